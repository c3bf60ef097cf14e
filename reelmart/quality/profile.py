"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: null count, exact distinct count, range or max length.

    Columns are unpivoted to rows and counted by value, so a single pass covers all of them.
    """
    stack_args = [
        (
            f"'{name}', {name}, double(NULL)"
            if data_type == "string"
            else f"'{name}', string({name} + 0), double({name})"
        )
        for name, data_type in df.dtypes
    ]
    value_counts = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(F.expr("count(*) AS cells"))
    )
    # A zero-count placeholder row keeps each column in the profile when the table is empty.
    placeholders = df.sparkSession.sql("SELECT 0L AS cells").withColumn(
        "column_name", F.explode(F.lit(df.columns))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(cells) AS total_rows"),
            F.expr("sum(if(text IS NULL, cells, 0)) AS null_rows"),
            F.expr("count(text) AS distinct_values"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("bigint(max(if(number IS NULL, length(text), NULL))) AS max_length"),
        )
    )
