"""Find distinct mints with lookalike symbols. Symbols come from pool names, which are unverified."""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lower, pandas_udf, regexp_replace

from poolscope.operators.joins import lookup_join
from poolscope.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_symbol(symbol_col: str) -> Column:
    """Normalize a symbol to NFKC, lowercase it and keep only letters and numbers. Spark lacks NFKC, hence the UDF."""

    def normalize_nfkc(symbols: pd.Series) -> pd.Series:
        return symbols.str.normalize("NFKC")

    return regexp_replace(
        lower(pandas_udf(normalize_nfkc, "string")(symbol_col)), r"[^\p{L}\p{N}]+", ""
    )


def lookalike_symbols(tokens: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return tokens that share a normalized symbol. ``main_token_id`` is the group member found in the most pools."""
    pool_tokens = pairs.selectExpr(
        "explode(array_distinct(array(mint_x_id, mint_y_id))) AS token_id"
    )
    normalized = checkpoint(
        tokens.withColumnRenamed("id", "token_id")
        .withColumn("folded", normalize_symbol("symbol"))
        .join(
            pool_tokens.groupBy("token_id").agg(count("*").alias("pools")),
            "token_id",
            "left",
        )
        .fillna(0, ["pools"])
    ).where("folded != ''")
    groups = normalized.groupBy("folded").agg(
        expr("count(*) AS group_size"),
        expr("min_by(token_id, struct(-pools, token_id)) AS main_token_id"),
    )
    return lookup_join(normalized, groups.where("group_size > 1"), ["folded"]).select(
        "token_id", "mint", "symbol", "folded", "group_size", "pools", "main_token_id"
    )
