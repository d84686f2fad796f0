"""Personal data in texts: fixed formats, and further spans that boosted trees pick from generous proposals."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmarket.session import stage

EXAMPLES = 6000   # made-up lines that the trees are trained on
PRECISION = 0.98  # that a threshold must reach on examples held back

# Formats that count whenever they hold, in the order of the result.  The guards in front keep the
# search linear in long runs; they never change where a match starts.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Places that may hold more, and may overlap: digits in any grouping or none, long mixed tokens, spelled-out addresses.
PROPOSALS = {
    "run": r"(?<![A-Za-z0-9])[0-9]{7,}+(?![A-Za-z])",
    "local": r"(?<![A-Za-z0-9])\+?[0-9]{0,3}\x20?\([0-9]{2,5}\)\x20?[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9])",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{16,}+",
    "address": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:[\[(]\x20?(?:at|@)\x20?[\])]|\x20at\x20|@)\x20?"
               r"[A-Za-z0-9-]++(?:(?:\x20?[\[(]\x20?(?:dot|\.)\x20?[\])]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]++)++",
}
KINDS = (*FORMATS, "secret")  # what a span can be
_CONTEXT = 40                 # characters before a place that its features see

# Made-up values for training: # stands for any digit, ~ for any of 0-9 and a-f, ^ for any capital letter.
_PRIVATE = ("################", "#### #### #### ####", "####-####-####-####", "(###) ###-####", "+# (###) ###-####", "###-###-####",
            "+## ### ### ####", "0### ######", "0##########", "+## (0##) ####-###", "###-##-####", "DE## #### #### #### #### ##",
            "~" * 40, "~" * 32, "~" * 64, "^^~~^~~^^~~~^#~~^^~~^#~~", "sk_~~~~~~~~^^~~~~^~~~~~~~~~~",
            "anna.## at mail# dot example dot com", "jo## [at] example.org",
            "kim(at)mail#.example.net", "lee at example dot org", "mia [at] post dot example")
_PUBLIC = ("20##-0#-1#", "20##-0#-1# 1#.00", "20##-20##", "1#/0#/20##", "1#.0#.20##", "# ### ###", "##.###.###",
           "978-#-##-######-#", "19##/19##", "# ### ### ###", "chapter-#-of-the-long-report", "release_notes_for_part_#",
           "20##/0#/1#/quarterly-figures", "1#.#.20## - 2#.#.20##", "shown at home.Then", "met at noon.It", "at last.And", "#######",
           "1#######", "20####1#", "(20##) ###-####")
_CUES = {
    "secret_cue": r"(?i)(?:token|key|secret|passw|pwd|auth|bearer|credential)",
    "contact_cue": r"(?i)(?:tel|phone|call|mobile|fax|contact|mail|card|account|iban|ssn)",
    "public_cue": r"(?i)(?:version|page|isbn|order|section|chapter|year|date|volume|since|price|total|[$€£%])",
}
_LEADS = ("and the other", "it was then", "token =", "api key:", "call us", "card", "on the page", "ISBN", "since", "total",
          "from there to", "in the year", "date:", "de la", "und die", "que les")


def find_personal_data(documents: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Where each whole text holds personal data, one row per input row.

    Returns ``doc_id``, ``base`` and ``added``: arrays of ``kind`` (its place in
    ``KINDS``), ``start`` and ``end`` (exclusive, in code points), in that order.
    ``base`` has what a fixed format proves: mail and network addresses, card
    numbers with a right check digit, international phone numbers.  ``added`` has
    proposals that the trees accept and that touch no span of ``base``.  A null
    or empty text has none; an empty table gives no rows.
    """
    found = stage(_places(documents.select("doc_id", "text")), "places")
    rows = _located(found.select("row", F.posexplode("places").alias("at", "place")))
    base = rows.where(F.col("source").isin(*FORMATS)).where(_holds()).select(
        "row", F.lit(True).alias("proven"), _kind_number(F.col("source")).alias("kind"), "start", "end")
    proposed = _features(rows.where(F.col("source").isin(*PROPOSALS)))
    accepted = _accept(documents.sparkSession, proposed, examples).select(
        "row", F.lit(False).alias("proven"), _kind_number(_kind_of_proposal()).alias("kind"), "start", "end")
    spans = _apart(base.union(accepted)).groupBy("row").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("proven") == proven, F.struct("kind", "start", "end")))).alias(name)
        for name, proven in (("base", True), ("added", False))])
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _places(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (a number for each row) and the ``places`` that any pattern finds.

    A place has its own text, the number of characters since the last place of
    the same pattern, and the last few of those.
    """
    def places(source: str, pattern: str) -> Column:
        between = F.split("text", pattern, -1)
        return F.zip_with(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), between, lambda hit, gap: F.struct(
            F.lit(source).alias("source"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(_CONTEXT)).alias("before"),
            hit.alias("text")))

    none = F.array().cast("array<struct<source:string,gap:int,before:string,text:string>>")
    wanted = {"email": F.contains("text", F.lit("@")), "address": F.col("text").rlike(r"@|(?i)\bat\b")}
    digits = F.col("text").rlike("[0-9]")
    found = [F.when(wanted.get(source, digits), places(source, pattern)).otherwise(none)
             for source, pattern in (FORMATS | PROPOSALS).items()]
    return texts.select("doc_id", F.monotonically_increasing_id().alias("row"), F.filter(
        F.concat(*[F.coalesce(f, none) for f in found]), lambda p: p["text"].isNotNull()).alias("places"))


def _located(places: DataFrame) -> DataFrame:
    """Places with ``start`` and ``end``, from the lengths of everything before them."""
    rows = places.select("row", "at", "place.*")
    passed = F.sum(F.col("gap") + F.char_length("text")).over(Window.partitionBy("row", "source").orderBy("at"))
    return rows.withColumn("end", passed.cast("int")).withColumn("start", F.col("end") - F.char_length("text"))


def _digits(text: str = "text") -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn() -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 above 9."""
    backwards = F.reverse(_digits())
    values = F.transform(F.split(F.regexp_replace(backwards, "(?<=.)(?=.)", " "), " "), lambda d, i: F.when(
        i % 2 == 1, F.translate(d, "123456789", "246813579")).otherwise(d).try_cast("int"))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _holds() -> Column:
    """Whether a place really has the format that its pattern suggests."""
    count, source = F.char_length(_digits()), F.col("source")
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(source == "ip", F.col("text").rlike(rf"^{small}(?:\.{small}){{3}}$"))
            .when(source == "card", F.when(count.between(16, 19), _luhn()).otherwise(False))
            .when(source == "phone", count.between(8, 15)).otherwise(True))


def _features(places: DataFrame) -> DataFrame:
    """Numbers about the format of a proposal and the words before it."""
    text = F.col("text")
    group = F.regexp_extract_all("text", F.lit("[0-9]+"), F.lit(0))
    numbers = {
        "is_secret": F.col("source") == "secret", "is_address": F.col("source") == "address",
        "n_digits": F.char_length(_digits()), "n_chars": F.char_length("text"), "n_groups": F.size(group),
        "longest_group": F.array_max(F.transform(group, F.char_length)),
        "n_letters": F.char_length(F.regexp_replace("text", "[^A-Za-z]", "")),
        "hex_only": text.rlike("^[0-9a-fA-F]+$"), "has_at": text.contains("@"),
        "spelled_out": text.rlike(r"(?i)[\[(]\x20?(?:at|@)|\x20dot\x20"),
        "slashes_or_dots": text.rlike("[0-9][./][0-9]"), "opens": text.rlike(r"^[+(]"),
        "like_a_date": text.rlike(r"(?:19|20)[0-9]{2}[-/.\x20]|[-/.](?:19|20)[0-9]{2}(?![0-9])"),
        "short_groups": text.rlike(r"^[0-9]{1,3}(?:[\x20.][0-9]{3})+$"),
        "isbn": text.rlike(r"^97[89][\x20-]"), "letters_between": text.rlike("[0-9][A-Za-z]+[0-9]"),
    } | {cue: F.col("before").rlike(pattern + r"[^.]{0,12}$") for cue, pattern in _CUES.items()}
    named = places.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in numbers.items()})
    return VectorAssembler(inputCols=list(numbers), outputCol="features").transform(named).drop(*numbers)


def labelled_places(spark: SparkSession, examples: int) -> DataFrame:
    """Proposals with features in made-up lines, and whether the line holds something private (``label``)."""
    def pick(options: tuple[str, ...], salt: int) -> Column:
        return F.get(F.array(*[F.lit(o) for o in options]), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int"))

    def drawn(c: Column, i: Column) -> Column:
        number = F.pmod(F.xxhash64("id", i), F.lit(1 << 20)).cast("int")
        return (F.when(c == "#", F.substring(F.lit("0123456789"), number % 10 + 1, F.lit(1)))
                .when(c == "~", F.substring(F.lit("0123456789abcdef"), number % 16 + 1, F.lit(1)))
                .when(c == "^", F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), number % 26 + 1, F.lit(1))).otherwise(c))

    lines = spark.range(0, examples, 1, 4).withColumn("label", (F.col("id") % 2).cast("double"))
    value = F.when(F.col("label") == 1, pick(_PRIVATE, 1)).otherwise(pick(_PUBLIC, 1))
    value = F.array_join(F.transform(F.split(F.regexp_replace(value, "(?<=.)(?=.)", "\n"), "\n"), drawn), "")
    texts = lines.select(F.struct("id", "label").alias("doc_id"), F.concat_ws(" ", pick(_LEADS, 2), value, F.lit("again")).alias("text"))
    places = _located(_places(texts).select(F.col("doc_id").alias("row"), F.posexplode("places").alias("at", "place")))
    return _features(places.where(F.col("source").isin(*PROPOSALS))).select("row.*", "source", "features")


def _accept(spark: SparkSession, proposed: DataFrame, examples: int) -> DataFrame:
    """The proposals that score above their source's threshold.

    Thresholds come from examples that the trees have not seen: the lowest score
    from which on the share of private ones is ``PRECISION``.
    """
    places = stage(labelled_places(spark, examples), "examples")
    held_back = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(places.where(~held_back))
    score = vector_to_array("probability")[1]
    tested = trees.transform(places.where(held_back)).select("source", "label", score.alias("score"))
    best_first = Window.partitionBy("source").orderBy(F.desc("score"))
    limits = (tested.withColumn("share", F.avg("label").over(best_first)).where(F.col("share") >= PRECISION)
              .groupBy("source").agg(F.min("score").alias("limit")))
    return trees.transform(proposed).withColumn("score", score).join(F.broadcast(limits), "source").where("score >= limit")


def _kind_of_proposal() -> Column:
    return (F.when(F.col("source") == "secret", "secret").when(F.col("source") == "address", "email")
            .when(F.char_length(_digits()) > 12, "card").otherwise("phone"))


def _kind_number(kind: Column) -> Column:
    return reduce(lambda when, i: when.when(kind == KINDS[i], i), range(1, len(KINDS)), F.when(kind == KINDS[0], 0))


def _apart(spans: DataFrame) -> DataFrame:
    """Proven spans, and the others that touch none of them and lie in no other."""
    order = Window.partitionBy("row").orderBy("start", F.desc("proven"), F.desc("end"), "kind")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    reached = F.max(F.when(F.col("proven"), F.col("end"))).over(before)
    follows = F.min(F.when(F.col("proven"), F.col("start"))).over(after)
    clear = (spans.withColumns({"reached": reached, "follows": follows})
             .where("proven or (coalesce(reached, 0) <= start and coalesce(follows, end) >= end)"))
    return clear.withColumn("covered", F.max("end").over(before)).where("proven or coalesce(covered, 0) < end")
