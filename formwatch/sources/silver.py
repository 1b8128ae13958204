"""Raw filings -> typed silver tables.

Insider files carry a header that does not match the content of nine columns, so the
load first realigns the columns (one projection of aliases; chained renames would
collide), then parses text into types and drops rows without company identity.  Text
columns are kept byte for byte.  Everything here is a narrow, per-row projection: no
shuffle, and Spark fuses it with the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.functions.parsing import parse_decimal, parse_iso_date, parse_whole
from formwatch.sources.schemas import HOLDING_COLUMNS, INSIDER_REALIGNMENT, TRADE_COLUMNS

log = logging.getLogger(__name__)


def realign_columns(raw: DataFrame, mapping: dict[str, str] = INSIDER_REALIGNMENT) -> DataFrame:
    """Rename mislabeled columns in a single projection; other columns pass through."""
    renamed = [F.col(src).alias(dst) for src, dst in mapping.items()]
    rest = [F.col(c) for c in raw.columns if c not in mapping]
    return raw.select(*renamed, *rest)


def type_trades(aligned: DataFrame) -> DataFrame:
    """Parse realigned insider text into silver types.  Unparsable values become NULL."""
    typed = {
        "filing_date": parse_iso_date("filing_date"),
        "transaction_date": parse_iso_date("transaction_date"),
        "shares": parse_whole("shares", "bigint"),
        "price_per_share": parse_decimal("price_per_share"),
        "shares_after_transaction": parse_decimal("shares_after_transaction"),
        "confidence_score": parse_whole("confidence_score", "int"),
    }
    return aligned.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in aligned.columns])


def typed_trades(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Realigned and typed trades, before rows without company identity are dropped."""
    return type_trades(realign_columns(raw)).select(*TRADE_COLUMNS, *keep)


def silver_trades(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver trades: realigned, typed, rows with a NULL cik or company_name dropped.
    One row per remaining raw row; exact copies stay.  ``keep`` adds raw columns such
    as ingest_time for incremental jobs."""
    return clean_trades(typed_trades(raw, keep), keep)


def clean_trades(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The twelve fact columns of rows that have both a cik and a company name."""
    return (typed.where(F.col("cik").isNotNull() & F.col("company_name").isNotNull())
            .select(*TRADE_COLUMNS, *keep))


def silver_holdings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver holdings: one row per raw row, filing date parsed, everything else as is."""
    cols = [parse_iso_date("filing_date").alias("filing_date") if c == "filing_date" else F.col(c)
            for c in HOLDING_COLUMNS]
    return raw.select(*cols, *keep)


def stamp_load(df: DataFrame, data_date, run_time) -> DataFrame:
    """Add load_date and load_timestamp literals."""
    return df.withColumns({
        "load_date": F.lit(data_date).cast("date"),
        "load_timestamp": F.lit(run_time).cast("timestamp"),
    })


def warn_on_null_keys(null_keys: int, table: str) -> None:
    if null_keys:
        log.warning("%s holds %d rows with a NULL cik", table, null_keys)


def prune_raw_filing_date(raw: DataFrame, start, end=None) -> DataFrame:
    """Keep raw rows whose filing_date text can parse to a date from ``start`` to ``end``.

    A parsed date is only produced from text exactly YYYY-MM-DD, and for such text the
    string order is the date order, so ``parsed >= start`` implies ``text >= 'start'``.
    This extra predicate on the raw column changes no result, but unlike a predicate on
    the parsed value it reaches the Parquet scan, where row-group statistics can skip
    data loaded long before the window."""
    raw = raw.where(F.col("filing_date") >= F.lit(start.isoformat()))
    return raw if end is None else raw.where(F.col("filing_date") <= F.lit(end.isoformat()))
