"""Document tables that tests build."""

SCHEMA = "doc_id long, text string, source string, shard string, row string"


def documents(spark, texts, first=0):
    """Texts numbered from ``first``, with extra columns whose names operators use themselves."""
    rows = [(first + n, text, None, "x", "y") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
