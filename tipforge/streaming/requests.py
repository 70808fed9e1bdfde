"""Streaming inference for prediction requests. Redelivered requests are counted only once.

Requests are validated and deduplicated in the stream. Each micro-batch is then scored as a static
DataFrame, which supports models too large to apply in a single pass over the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipforge.ml.scoring import TipModel
from tipforge.operators.requests import INVALID, parse_request_bodies
from tipforge.schema import PREDICTION
from tipforge.streaming.endpoints import StreamFolder
from tipforge.streaming.repeats import deduplicate_stream

# Daily summary column -> (per-response SQL expression, aggregate function).
_SUMMARY_AGGREGATES = {
    "request_count": ("1L", "sum"),
    "invalid_count": (f"bigint(status = '{INVALID}')", "sum"),
    "prediction_sum": (PREDICTION, "sum"),
    "prediction_min": (PREDICTION, "min"),
    "prediction_max": (PREDICTION, "max"),
}


def parse_and_deduplicate_requests(
    requests: DataFrame, state_ttl: str | None = None
) -> DataFrame:
    """Return one row per ``request_id`` with its ``status`` and typed inputs, keeping late rows.

    Deduplication runs after parsing to avoid shuffling the large request bodies.
    """
    return deduplicate_stream(
        parse_request_bodies(requests), F.col("request_id"), state_ttl
    )


def start_answering(
    requests: DataFrame, model: TipModel, folder: StreamFolder
) -> StreamingQuery:
    """Start a query that appends each request's response to ``folder.rows()`` exactly once.

    ``requests`` must be the output of ``parse_and_deduplicate_requests``.
    """
    return folder.append_rows(requests, model.answer_parsed)


def start_daily_summary(
    requests: DataFrame, model: TipModel, folder: StreamFolder
) -> StreamingQuery:
    """Start a query that maintains daily request counts and prediction stats in ``folder.report()``.

    ``requests`` must be the output of ``parse_and_deduplicate_requests``.
    """

    def merge_batch(totals_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        metrics_df = model.answer_parsed(batch_df).selectExpr(
            "date(received_at) AS request_date",
            *(f"{expr} AS {name}" for name, (expr, _) in _SUMMARY_AGGREGATES.items()),
        )
        by_date = (
            metrics_df if totals_df is None else metrics_df.unionByName(totals_df)
        ).groupBy("request_date")
        return by_date.agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (_, agg_func) in _SUMMARY_AGGREGATES.items()
            )
        )

    def with_prediction_mean(totals_df: DataFrame) -> DataFrame:
        mean = F.expr("try_divide(prediction_sum, request_count - invalid_count)")
        summary_df = totals_df.withColumn("prediction_sum", mean)
        return summary_df.withColumnRenamed("prediction_sum", "prediction_mean")

    return folder.accumulate_report(requests, merge_batch, with_prediction_mean)
