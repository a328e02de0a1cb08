"""Parse deliveries into typed rows and flag those that cannot be loaded."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mansard import model
from mansard.functions import conform
from mansard.functions.columns import columns_named, rewrite
from mansard.model import BATCH_COLUMN, LINE_COLUMN
from mansard.operators.conform import conform_columns, with_effective_time
from mansard.operators.headers import require_columns

BLANK_KEY = "blank_key"

DELIVERY_PARSERS = {
    **dict.fromkeys(
        ("listing_id", *model.CODE_COLUMNS, "city", "description_fr"), conform.TEXT
    ),
    **dict.fromkeys(model.DATES, conform.TIME),
    **{
        name: conform.amount_parser(dtype) for name, dtype in model.AMOUNT_TYPES.items()
    },
    **dict.fromkeys(model.COUNTS, conform.COUNT),
    **dict.fromkeys(model.FLAGS, conform.FLAG),
    "floor": conform.bounded_int_parser(*model.FLOOR_RANGE),
    "build_year": conform.YEAR,
    "zipcode": conform.POSTCODE,
}


def conform_deliveries(deliveries: DataFrame, load_time: datetime) -> DataFrame:
    """Return one typed row per input row, in a single pass that never fails on bad data.

    ``deliveries`` must contain ``DELIVERY_COLUMNS``. The optional ``batch_no`` and ``line_no``
    columns order the batches and their rows; the default is a single batch in scan order.

    Two validation columns are added: ``complete`` is true if the row has all three codes, a city
    and a postcode, and ``fault`` holds an error code if the row cannot be stored, else null.
    """
    df = require_columns(
        deliveries, model.DELIVERY_COLUMNS, optional=[BATCH_COLUMN, LINE_COLUMN]
    )
    df = rewrite(
        df,
        columns_named(BATCH_COLUMN, LINE_COLUMN).of(df, StringType),
        lambda text: text.cast("long"),
    )
    defaults = {BATCH_COLUMN: F.lit(1), LINE_COLUMN: F.monotonically_increasing_id()}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    # start_date is only a fallback for change_date, so ignore invalid values when it is unused.
    no_change_date = F.coalesce(F.col("change_date").cast("string") == "", F.lit(True))
    df = df.withColumns(
        {**missing_cols, "start_date": F.when(no_change_date, F.col("start_date"))}
    )

    typed = with_effective_time(
        conform_columns(df, DELIVERY_PARSERS, "fault"), load_time
    )
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in model.DIMENSIONS))
    blank_key_error = F.when(F.col("listing_id").isNull() & is_complete, BLANK_KEY)
    return typed.select(
        BATCH_COLUMN,
        LINE_COLUMN,
        F.col("listing_id").alias("external_listing_id"),
        *model.DIMENSIONS,
        *model.STABLE_ATTRIBUTES,
        "valid_from",
        *model.MEASURES,
        F.col("change_date").alias("source_change_ts"),
        F.col("description_fr").alias("body"),
        is_complete.alias("complete"),
        F.coalesce(blank_key_error, "fault").alias("fault"),
    )
