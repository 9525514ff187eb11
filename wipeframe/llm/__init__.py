"""Jobs that prepare text for training language models: classification,
removal of copies and benchmark passages, tokenising, scoring, sharding and
archive audits.  Each module reads the corpus tables of one folder and returns
a DataFrame; nothing outside this package imports it."""
