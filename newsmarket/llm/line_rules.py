"""Quality rules for texts that clean single lines first and then judge what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
NOISE = SYMBOLS + "!"
BARS = "|»›•"
ENDS = ".!?…。！？｡।॥؟۔։።፧។။།"  # full stops and question marks of all scripts that have their own
SHORT = 12  # words of a line that a phrase can mark as boilerplate
BOILERPLATE = ("all rights reserved", "cookie policy", "use of cookies", "uses cookies", "enable javascript",
               "privacy policy", "terms of service", "terms of use", "lorem ipsum", "click here", "subscribe to our")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` has it in a loop."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of anything but the space and the characters 9 to 13."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda w: w != "")


def without_space(text: Column) -> Column:
    return F.translate(text, _SPACE, "")


def repeated_window_words(parts: Column, size: int = 3) -> Column:
    """Number of words inside windows of ``size`` words that occur at least twice.

    Windows are sorted by a number that has part of their hash above and their
    place below; of the few that lie close, the whole hashes are compared.
    """
    def has_twin(items: Column, same_as) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(same_as(F.get(items, i - 1), x) | same_as(F.get(items, i + 1), x),
                              same_as(F.get(items, i - 1), x), same_as(F.get(items, i + 1), x), F.lit(False))

        return F.filter(items, twin)

    def places(hashes: Column) -> Column:
        """Starts of the windows whose hash occurs twice, in order."""
        count = F.size(hashes).cast("long")
        room = (F.lit(float(1 << 62)) / count).cast("long")
        keys = _let(room, lambda r: F.transform(hashes, lambda h, i: F.pmod(h, r) * count + i))
        near = _let(F.sort_array(keys), lambda k: has_twin(k, lambda x, y: F.abs(x - y) < count))
        exact = F.sort_array(F.transform(near, lambda k: F.struct(
            F.get(hashes, F.pmod(k, count).cast("int")).alias("hash"), F.pmod(k, count).cast("int").alias("at"))))
        equal = _let(exact, lambda w: has_twin(w, lambda x, y: x.hash == y.hash))
        return F.sort_array(F.transform(equal, lambda w: w.at))

    def covered(hashes: Column) -> Column:
        total = F.aggregate(
            places(hashes), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("at")),
            lambda a, at: F.struct((a.n + F.least(F.lit(size), at - a.at)).alias("n"), at.alias("at"))).n
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(total)

    def count(all_words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(all_words) - size),
                             lambda i: F.xxhash64(*(F.get(all_words, i + j) for j in range(size))))
        return F.when(F.size(all_words) <= size, F.lit(0).cast("long")).otherwise(_let(hashes, covered))

    return _let(parts, count)


def _counted(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _has_phrase(text: Column) -> Column:
    return text.rlike("(?i)" + "|".join(BOILERPLATE))


def line_fails(line: Column, finished: Column) -> Column:
    """Whether a line is navigation, noise, boilerplate or unfinished text.

    Navigation has a separator such as ``|`` for every five words or fewer.
    Noise has a symbol or an exclamation mark for every two words or fewer.
    Boilerplate is a line of up to SHORT words with one of a few phrases of web
    pages; a longer one may be an article about them.  Unfinished text is a
    line of over ten words in a paragraph that isn't ``finished``, which means
    that no punctuation in it ends a sentence.  A blank line never fails.
    """
    def fails(n_words: Column) -> Column:
        bars, noise = _counted(line, BARS), _counted(line, NOISE)
        return (n_words > 0) & (((bars >= 2) & (bars * 5 >= n_words)) | ((noise >= 4) & (noise * 2 >= n_words))
                                | ((n_words > 10) & ~finished) | ((n_words <= SHORT) & _has_phrase(line)))

    return _let(F.size(words(line)), fails)


def good_lines(text: Column) -> Column:
    """The text without the lines that fail; paragraphs are what blank lines part."""
    def good(paragraph: Column) -> Column:
        def keep(finished: Column) -> Column:
            return F.array_join(F.filter(F.split(paragraph, "\n", -1), lambda line: ~line_fails(line, finished)), "\n")

        return _let(paragraph.rlike(f"[{ENDS}]"), keep)

    return F.array_join(F.transform(F.split(text, r"(?<=\n)(?=[\x20\t\x0B-\r]*\n)", -1), good), "")


def _may_have_failing_line(text: Column) -> Column:
    """False only if no line of the text can fail, which is quick to see for most texts."""
    return ((_counted(text, BARS) >= 2) | (_counted(text, NOISE) >= 4) | text.rlike(f"(?m)^[^{ENDS}\n]+$")
            | _has_phrase(text))


def apply_line_rules(documents: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Judge each text by its lines and its totals.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (without the lines that
    fail), ``lost`` (the part of the words in those) and ``kept``; input
    columns of these names are replaced.  A text is kept if it has 50 words or
    more, no more than half of them lie in repeated windows of three, and
    cleaning loses no more than ``max_lost``.  A null text counts as empty.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost", "kept")
    kept = [c for c in documents.columns if c not in made]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: without_space(line) != "")
    clean = F.when(_may_have_failing_line(text), good_lines(text)).otherwise(text)
    counted = documents.select(
        *kept, F.length(without_space(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("repeated"))).alias("_words"),
        clean.alias("clean_text"))
    return (counted.withColumn("n_words", F.col("_words.n")).withColumn("n_repeat_words", F.col("_words.repeated"))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("lost", 1 - F.length(without_space(F.col("clean_text"))) / F.greatest("word_chars", F.lit(1)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)).drop("_words"))
