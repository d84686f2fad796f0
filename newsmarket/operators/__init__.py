"""DataFrame operators: news, sentiment, prices, indicators, joins, scaling, sequences, evaluation."""
