"""Jobs: one function (spark, data folder) -> DataFrame per query, built from the operators."""
