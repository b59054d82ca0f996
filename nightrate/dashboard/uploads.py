"""Parse and summarise user-uploaded listing files, which may be raw or cleaned and vary in schema."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count_if,
    get,
    lit,
    map_from_arrays,
    month,
    size,
    substr,
    transform,
    when,
)

from nightrate.analytics.prices import compute_room_type_box_stats
from nightrate.dashboard.charts import CHART_COLUMNS, build_report_charts
from nightrate.dashboard.headlines import compute_kpis
from nightrate.dashboard.selections import (
    FACETS,
    AVAILABLE_FACETS_COLUMN,
    get_filter_options,
)
from nightrate.functions.dates import month_name
from nightrate.functions.parsing import (
    PLAIN_DECIMAL,
    parse_date,
    parse_price,
    parse_integer,
)
from nightrate.operators.distribution import Distribution
from nightrate.plans.staging import checkpoint
from nightrate.preparation.cleaning import BOROUGH
from nightrate.preparation.encoding import ENTIRE_HOME, ROOM_TYPE_PREFIX
from nightrate.sources.uploads import (
    field_at,
    has_columns,
    is_malformed,
    is_well_formed,
    position_of,
    parse_upload_records,
)

# Source columns that are parsed into typed columns in the combined table.
TYPED_FIELDS = (
    "id",
    "price",
    "last_scraped",
    BOROUGH,
    "room_type",
    "accommodates",
    "availability_365",
    "description",
)

LISTING_COLUMNS = (
    "upload_id",
    "record_no",
    "listing_id",
    "price",
    "month_name",
    "borough",
    "room_type",
    "accommodates",
    "availability_365",
    "description",
)

# Values that mark a one-hot indicator as true in a cleaned file.
INDICATOR_TRUE_VALUES = ("True", "1")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse all uploaded lines into a common schema, shared by `get_valid_listings` and `get_malformed_records`.

    Columns without a typed counterpart are kept as strings in `other_fields`, unless they are derived from the price.
    """
    other_names = F.filter(
        array_except("header", lit(list(TYPED_FIELDS))),
        lambda name: ~_is_price_derived(name),
    )
    file_metadata = {
        **_field_positions(*TYPED_FIELDS),
        "other_names": other_names,
        "other_positions": transform(other_names, position_of),
    }
    return parse_upload_records(uploads, file_metadata).select(
        *[name for name in uploads.columns if name != "content"],
        "record_no",
        "problem",
        when(is_malformed(), col("record")).alias("record"),
        *[value.alias(name) for name, value in _typed_fields().items()],
        map_from_arrays("other_names", transform("other_positions", field_at)).alias(
            "other_fields"
        ),
    )


def get_valid_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records, without deduplicating records or files."""
    return parsed_df.filter(is_well_formed()).select(*LISTING_COLUMNS, "other_fields")


def get_malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records with their parse error and full raw text."""
    return parsed_df.filter(is_malformed()).select(
        "upload_id", "record_no", "problem", "record"
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Profile each file: column and record counts, price format, price-derived column count and supported charts."""
    file_metadata = {
        "n_columns": size("header"),
        "has_price": has_columns("price"),
        "n_leak_columns": size(F.filter("header", _is_price_derived)),
        **{
            f"can_{chart}": has_columns(*required)
            for chart, required in CHART_COLUMNS.items()
        },
    }
    n_text_prices = count_if(is_well_formed() & ~_field("price").rlike(PLAIN_DECIMAL))
    price_format = (
        when(~col("has_price"), "absent")
        .when(n_text_prices > 0, "text")
        .otherwise("numeric")
    )
    return (
        parse_upload_records(uploads, file_metadata | _field_positions("price"))
        .groupBy("upload_id", *file_metadata)
        .agg(
            count_if(is_well_formed()).alias("n_records"),
            count_if(is_malformed()).alias("n_malformed"),
            price_format.alias("price_format"),
        )
        .select(
            "upload_id",
            "n_columns",
            "n_records",
            "n_malformed",
            "price_format",
            "n_leak_columns",
            *[f"can_{chart}" for chart in CHART_COLUMNS],
        )
    )


def compute_upload_kpis(uploads: DataFrame) -> DataFrame:
    """Compute the KPIs for each file. `n_boroughs` is null if the file has no borough column."""
    records = parse_upload_records(
        uploads,
        {"has_boroughs": has_columns(BOROUGH), **_field_positions("price", BOROUGH)},
    ).select(
        "upload_id",
        "has_boroughs",
        is_well_formed().cast("int").alias("n"),
        when(is_well_formed(), parse_price(_field("price"))).alias("price"),
        when(is_well_formed(), _field(BOROUGH)).alias("borough"),
    )
    kpis = compute_kpis(records, ["upload_id", "has_boroughs"], "n")
    return kpis.withColumn(
        "n_boroughs", when(col("has_boroughs"), col("n_boroughs"))
    ).drop("has_boroughs")


def build_upload_view(uploads: DataFrame) -> DataFrame:
    """Extract the dashboard columns from every uploaded line, decoding room types in files with only indicators.

    `n_listings` is 1 for a well-formed record and 0 for any other line. `AVAILABLE_FACETS_COLUMN` and the `can_<chart>`
    flags indicate which facets and charts the source file's columns support.
    """
    has_field = {name: has_columns(name) for name in TYPED_FIELDS}
    has_field["room_type"] |= size(_fallback_indicators()) > 0
    file_metadata = {
        AVAILABLE_FACETS_COLUMN: sum(
            has_field[facet.source].cast("int") * (1 << bit)
            for bit, facet in enumerate(FACETS)
        ),
        **{
            f"can_{chart}": reduce(and_, map(has_field.get, required))
            for chart, required in CHART_COLUMNS.items()
        },
    }
    fields = _typed_fields()
    decoded_room_type = when(
        size("indicators") > 0, _first_level(_active_indicators(), ENTIRE_HOME)
    )
    fields["room_type"] = coalesce(decoded_room_type, fields["room_type"])
    view_columns = (
        "price",
        "borough",
        "month_name",
        "room_type",
        "accommodates",
        "availability_365",
    )
    return parse_upload_records(
        uploads,
        {
            **file_metadata,
            **_field_positions(*TYPED_FIELDS),
            "indicators": _fallback_indicators(),
        },
    ).select(
        "upload_id",
        "record_no",
        *file_metadata,
        is_well_formed().cast("int").alias("n_listings"),
        *[when(is_well_formed(), fields[name]).alias(name) for name in view_columns],
    )


def get_upload_filter_options(uploads: DataFrame) -> DataFrame:
    """Return the dashboard filter options for each file."""
    return get_filter_options(build_upload_view(uploads), "upload_id")


def get_box_plot_prices(
    view: DataFrame, *keys: str, small_groups: bool = False
) -> Distribution:
    """Return the price distribution by room type for the `build_upload_view` rows eligible for a box plot."""
    eligible_df = view.filter("can_box").dropna(subset="room_type")
    return Distribution.of(
        eligible_df, "price", [*keys, "room_type"], small_groups=small_groups
    )


def compute_upload_box_stats(uploads: DataFrame) -> DataFrame:
    """Compute box plot statistics of price by room type for each file that has both."""
    return compute_room_type_box_stats(
        get_box_plot_prices(build_upload_view(uploads), "upload_id")
    )


def build_upload_reports(uploads: DataFrame) -> DataFrame:
    """Build each file's price histogram and, if it has the required columns, its median availability by month."""
    keys = ("upload_id", "n_listings")
    view = checkpoint(
        build_upload_view(uploads).select(
            *keys, "can_availability", "price", "month_name", "availability_365"
        )
    )
    availability_df = view.filter("can_availability")
    return build_report_charts(
        availability_df.select("upload_id").distinct(),
        lambda: view,
        lambda: availability_df,
    )


def decode_room_types(
    uploads: DataFrame, dropped_level: str = ENTIRE_HOME
) -> DataFrame:
    """Return each record's room type and active indicator count, for files with only one-hot encoded room types.

    Uses the first active indicator in header order, falling back to the level dropped during encoding.
    """
    room_type = _first_level(col("set_indicators"), dropped_level).alias("room_type")
    return (
        parse_upload_records(uploads, {"indicators": _fallback_indicators()})
        .filter((size("indicators") > 0) & is_well_formed())
        .withColumn("set_indicators", _active_indicators())
        .select(
            "upload_id", "record_no", room_type, size("set_indicators").alias("n_set")
        )
    )


def _fallback_indicators() -> Column:
    """Return the room type indicator names in the header, or an empty array if the file has a `room_type` column."""
    lacks_room_type = ~array_contains("header", "room_type")
    return F.filter(
        array_distinct("header"),
        lambda name: name.startswith(ROOM_TYPE_PREFIX) & lacks_room_type,
    )


def _active_indicators() -> Column:
    return F.filter(
        "indicators",
        lambda name: field_at(position_of(name)).isin(*INDICATOR_TRUE_VALUES),
    )


def _first_level(active_indicators: Column, dropped_level: str) -> Column:
    return coalesce(
        substr(get(active_indicators, 0), lit(len(ROOM_TYPE_PREFIX) + 1)),
        lit(dropped_level),
    )


def _typed_fields() -> dict[str, Column]:
    return {
        "listing_id": parse_integer(_field("id"), "bigint"),
        "price": parse_price(_field("price")),
        "month_name": month_name(month(parse_date(_field("last_scraped")))),
        "borough": _field(BOROUGH),
        "room_type": _field("room_type"),
        "accommodates": parse_integer(_field("accommodates"), "int"),
        "availability_365": parse_integer(_field("availability_365"), "int"),
        "description": _field("description"),
    }


def _is_price_derived(name: Column) -> Column:
    return (name != "price") & name.rlike("(?i)price")


def _field_positions(*names: str) -> dict[str, Column]:
    return {f"{name}_position": position_of(name) for name in names}


def _field(name: str) -> Column:
    return field_at(col(f"{name}_position"))
