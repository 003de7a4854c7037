"""Incrementally update municipal literacy rates from a stream of pupil records.

A late record can retract an earlier record's contribution. Floating-point sums cannot support this:
subtracting a huge weight would also lose the small weights summed with it. Each weight is therefore
encoded as integer `units` at a binary `scale`, and each municipality keeps one exact sum per scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.numbers import snap_to_zero
from tablerefinery.plans.silver.pupils import PUPIL_KEY, deduplicate_pupil_records
from tablerefinery.session import checkpoint
from tablerefinery.sinks.keyed import KeyedTable, supersedes_stored
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import stream_table
from tablerefinery.streaming.runner import Pace, run_stream

RATES_TABLE = "gold.running_literacy_rates"
COUNTED_PUPILS_TABLE = "gold.running_literacy_pupils"

_GROUP_KEY = ("ano", "co_municipio")
_PUPIL_SCHEMA = "ano bigint, id_aluno bigint, record_no bigint, co_municipio string, scale int, units bigint, literate int"
_RATE_SCHEMA = """ano bigint, co_municipio string, enrolled bigint, assessed_pupils bigint, rate double, last_batch_no bigint,
    sums map<int, struct<units: decimal(38, 0), literate_units: decimal(38, 0)>>"""


def _prepare_counted_pupils(records: DataFrame) -> DataFrame:
    """Return each pupil's first record. An assessed pupil's weight is exactly `units * 2 ** (scale - 54)`."""
    scale_expr = "if(assessed, greatest(8 * floor(log2(vl_peso) / 8), -1074), 0)"
    return deduplicate_pupil_records(records).selectExpr(
        *PUPIL_KEY,
        "record_no",
        "co_municipio",
        f"int(least({scale_expr}, 1016)) AS scale",
        "if(assessed, bigint(vl_peso / pow(2, scale) * pow(2, 54)), 0) AS units",
        "if(assessed, in_alfabetizado, 0) AS literate",
    )


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute deltas per year and municipality: incoming records minus the stored records they replace."""
    signed_structs = (
        f"struct({sign} AS sign, {prefix}co_municipio, {prefix}scale, {prefix}units, {prefix}literate)"
        for sign, prefix in ((1, ""), (-1, "stored."))
    )
    return (
        changes.selectExpr("ano", f"inline(array({', '.join(signed_structs)}))")
        .filter("scale IS NOT NULL")
        .groupBy(*_GROUP_KEY, "scale")
        .agg(
            expr("sum(sign) AS enrolled"),
            expr("sum(if(units > 0, sign, 0)) AS assessed_pupils"),
            expr("sum(CAST(sign * units AS DECIMAL(38, 0))) AS units"),
            expr(
                "sum(CAST(sign * units * literate AS DECIMAL(38, 0))) AS literate_units"
            ),
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            expr("sum(enrolled) AS enrolled"),
            expr("sum(assessed_pupils) AS assessed_pupils"),
            expr(
                "map_from_entries(collect_list(struct(scale, struct(units, literate_units)))) AS sums"
            ),
        )
    )


def _apply_deltas(paired: DataFrame) -> DataFrame:
    summed_fields = ", ".join(
        f"nvl(new.{name}, 0) + nvl(old.{name}, 0) AS {name}"
        for name in ("units", "literate_units")
    )
    merged_sums = f"nvl(map_zip_with(sums, stored.sums, (scale, new, old) -> struct({summed_fields})), sums)"

    def build_total_expr(field: str) -> str:
        term = f"double(entry.value.{field}) * pow(2, entry.key - array_max(map_keys(sums)))"
        return f"aggregate(sort_array(map_entries(sums)), 0D, (total, entry) -> total + {term})"

    counts = {
        name: expr(f"{name} + nvl(stored.{name}, 0)")
        for name in ("enrolled", "assessed_pupils")
    }
    return (
        paired.filter(supersedes_stored(["last_batch_no"], ">"))
        .withColumns(
            counts
            | {
                "sums": expr(
                    f"map_filter({merged_sums}, (scale, sum) -> sum.units > 0)"
                )
            }
        )
        .withColumn(
            "rate",
            expr(
                f"100 * try_divide({build_total_expr('literate_units')}, {build_total_expr('units')})"
            ),
        )
        .withColumn("rate", snap_to_zero("rate"))
    )


def stream_pupil_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain literacy rates per municipality, handling late, duplicate and out-of-order records.

    Deduplicated pupil records are stored by year and pupil ID range, and a batch reads only the
    ranges it affects. The rates table is updated before the pupils table and tracks the last batch
    applied, so a batch replayed after a restart is counted exactly once.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pupils_table = KeyedTable(
        warehouse.location(COUNTED_PUPILS_TABLE), _PUPIL_SCHEMA, PUPIL_KEY, ("ano",)
    )
    rates_table = KeyedTable(
        warehouse.location(RATES_TABLE), _RATE_SCHEMA, _GROUP_KEY, ("ano",)
    )

    def merge_batch(records: DataFrame, batch_id: int) -> None:
        changes = checkpoint(
            pupils_table.pair(_prepare_counted_pupils(records)).filter(
                supersedes_stored(["record_no"], "<")
            )
        )
        rates_table.merge(
            _compute_deltas(changes).selectExpr("*", f"{batch_id}L AS last_batch_no"),
            _apply_deltas,
        )
        pupils_table.apply(changes)

    run_stream(
        stream_table(spark, data_dir, "pupil_results", pace.files_per_batch),
        merge_batch,
        warehouse,
        RATES_TABLE,
        pace,
    )
    return (
        rates_table.read()
        .filter("enrolled > 0")
        .select(*_GROUP_KEY, "enrolled", "assessed_pupils", "rate")
    )
