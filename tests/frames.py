"""Small tables that tests build."""


def one_col(spark, values, name="v"):
    """A table with one text column."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
