"""The daily dashboard refresh: every report computed once, under the viewer's filters, and stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.operators import reports, views
from formwatch.params import RunParams
from formwatch.sources import sinks


@dataclass(frozen=True)
class Filters:
    """What the viewer chose: filing dates from ``start`` to ``end`` (default: the lookback period),
    the least conviction of holdings, and security titles (None: all)."""
    start: date | None = None
    end: date | None = None
    min_conviction: int = 50
    titles: Sequence[str] | None = None


def refresh(trades: DataFrame, holdings: DataFrame, root: str, params: RunParams, filters: Filters = Filters()) -> DataFrame:
    """Store each report's rows in ``root/dashboard/<report>``; return report, filtered_rows (what its
    filter keeps, NULL without a filter) and row_count.

    Cleaned trades, holdings and the sentiment table are written once and shared by all reports,
    which then read only the columns they need.  One pass over each table counts what the
    filters keep."""
    spark = trades.sparkSession
    t, h = (spark.read.schema(df.schema).parquet(sinks.write_overwrite(df, f"{root}/silver/{name}"))
            for name, df in (("trades", trades), ("holdings", holdings)))
    view = views.insider_sentiment(views.scope(t, params))
    s = spark.read.schema(view.schema).parquet(sinks.write_overwrite(view, f"{root}/gold/insider_sentiment"))

    start, end = filters.start or params.cutoff, filters.end or params.as_of
    in_range = F.col("filing_date").between(F.lit(start), F.lit(end))
    of_type = F.lit(True) if filters.titles is None else F.col("security_title").isin(list(filters.titles))
    convinced = F.col("conviction_score") >= filters.min_conviction
    dated, titled = t.agg(F.count_if(in_range), F.count_if(of_type)).first()
    strong = h.agg(F.count_if(convinced)).first()[0]
    t_dated, t_titled = reports.date_range_filter(t, start, end), reports.security_type_filter(t, filters.titles)
    h_strong = reports.conviction_filter(h, filters.min_conviction)

    built = {
        "institution_count": (reports.institution_count(h), None),
        "total_aum": (reports.total_aum(h), None),
        "average_conviction": (reports.average_conviction(h), None),
        "transaction_count": (reports.transaction_count(t), None),
        "bullish_count": (reports.bullish_count(s), None),
        "neutral_share": (reports.neutral_share(s), None),
        "top_institutions": (reports.top_institutions(h_strong), strong),
        "top_company_activity": (reports.top_company_activity(t_dated), dated),
        "daily_timeline": (reports.daily_timeline(t_dated), dated),
        "security_distribution": (reports.security_distribution(t_titled), titled),
        "sentiment_distribution": (reports.sentiment_distribution(s), None),
        "top_positions": (reports.top_positions(h_strong), strong),
        "recent_transactions": (reports.recent_transactions(t), None),
        "company_sentiment": (reports.company_sentiment(s), None),
        "security_options": (reports.security_options(t), None),
        "company_options": (reports.company_options(t), None),
        "sentiment_options": (reports.sentiment_options(s), None),
        "score_histogram": (reports.score_histogram(t), None),
        "buy_sell_ratio": (reports.buy_sell_ratio(t), None),
        "monthly_trend": (reports.monthly_trend(t), None),
        "last_update": (reports.last_update(t), None),
        "data_freshness": (reports.data_freshness(t, params.as_of), None),
        "layer_record_counts": (reports.layer_record_counts(h, t, s), None),
    }
    rows = []
    for name, (report, kept) in built.items():
        path = sinks.write_overwrite(report, f"{root}/dashboard/{name}")
        rows.append((name, kept, spark.read.schema(report.schema).parquet(path).count()))
    return spark.createDataFrame(rows, "report string, filtered_rows bigint, row_count bigint")
