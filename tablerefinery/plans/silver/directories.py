"""Load the municipality and state directories from landed JSON files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct, when

from tablerefinery.functions.names import matches_pattern
from tablerefinery.functions.text import strip_whitespace_sql
from tablerefinery.operators.dedup import keep_first
from tablerefinery.session import overridden
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.json_arrays import read_json_arrays
from tablerefinery.sources.tables import read_table

MUNICIPALITY_DIRECTORY = "silver.diretorio_municipios"
STATE_DIRECTORY = "silver.diretorio_ufs"
INVALID_DIRECTORY_FILES = "monitoring.invalid_directory_files"

_MUNICIPALITY_FILES = "municipios_*.json"
_STATE_FILES = "estados_*.json"
# Use VARIANT so that a type mismatch in one field does not invalidate the whole file.
_FIELDS = "id variant, nome variant, sigla variant, regiao variant, microrregiao variant, `regiao-imediata` variant"


class Directories(NamedTuple):
    """The stored municipality and state directory tables."""

    municipalities: DataFrame
    states: DataFrame


def _value_sql(field: str, *path: str) -> str:
    json_path = "".join(f'["{key}"]' for key in path)
    return f"try_variant_get(element.`{field}`, '${json_path}')"


def _extract_text(*path: str) -> Column:
    return expr(strip_whitespace_sql(f"try_cast({_value_sql(*path)} AS STRING)"))


def _extract_id(*path: str) -> Column:
    """Extract a JSON integer or a string of ASCII digits as a bigint, or null for any other value."""
    variant_type = expr(f"schema_of_variant({_value_sql(*path)})")
    is_integer = (variant_type == "BIGINT") | (
        variant_type == "STRING"
    ) & _extract_text(*path).rlike(r"\A[0-9]+\z")
    return when(is_integer, _extract_text(*path).try_cast("bigint"))


def _extract_area(*path: str, texts: tuple[str, ...] = ("nome",)) -> Column:
    return struct(
        _extract_id(*path, "id").alias("id"),
        *(_extract_text(*path, name).alias(name) for name in texts),
    )


def _deduplicate_by_id(
    elements: DataFrame, file_pattern: str, *extra_columns: Column
) -> DataFrame:
    """Drop elements with a null id or name, then keep the first per id, ordered by file name and position."""
    parsed_df = elements.filter(matches_pattern("nome", file_pattern)).select(
        _extract_id("id").alias("id"),
        _extract_text("nome").alias("nome"),
        *extra_columns,
        elements.nome.alias("_source_file"),
        "element_no",
    )
    return keep_first(
        parsed_df.dropna(subset=["id", "nome"]), ["id"], ["_source_file", "element_no"]
    )


def load_directories(files: DataFrame, warehouse: Warehouse) -> Directories:
    """Overwrite both directory tables from the landed `files` and report invalid files."""
    directory_files = files.filter(
        matches_pattern("nome", _MUNICIPALITY_FILES, _STATE_FILES)
    )
    # Resolve duplicate JSON keys inside variants to the last value, as for other fields.
    with overridden(warehouse.spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        elements, invalid_files = read_json_arrays(directory_files, _FIELDS)
    report_faulty_files(invalid_files, warehouse, INVALID_DIRECTORY_FILES)

    state_id = coalesce(
        _extract_id("microrregiao", "mesorregiao", "UF", "id"),
        _extract_id("regiao-imediata", "regiao-intermediaria", "UF", "id"),
    )
    microregion = _extract_area("microrregiao").withField(
        "mesorregiao", _extract_area("microrregiao", "mesorregiao")
    )
    municipalities = _deduplicate_by_id(
        elements,
        _MUNICIPALITY_FILES,
        state_id.alias("co_uf"),
        microregion.alias("microrregiao"),
    ).selectExpr(
        "string(id) AS co_municipio", "nome", "co_uf", "microrregiao", "_source_file"
    )
    states = _deduplicate_by_id(
        elements,
        _STATE_FILES,
        _extract_text("sigla").alias("sigla"),
        _extract_area("regiao", texts=("sigla", "nome")).alias("regiao"),
    ).select("id", "sigla", "nome", "regiao", "_source_file")
    return Directories(
        warehouse.replace(MUNICIPALITY_DIRECTORY, municipalities),
        warehouse.replace(STATE_DIRECTORY, states),
    )


def directory_json_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed municipality and state directories and return their flattened union, tagged by `geo_level`.

    A municipality's state comes from its micro-region, falling back to its immediate region.
    """
    files = read_table(spark, data_dir, "context_files")
    municipalities, states = load_directories(
        files, warehouse or Warehouse.scratch(spark)
    )
    flat_municipalities = municipalities.selectExpr(
        "'municipality' AS geo_level",
        "bigint(co_municipio) AS id",
        "nome",
        "co_uf",
        *(f"microrregiao.{field} AS micro_{field}" for field in ("id", "nome")),
        *(
            f"microrregiao.mesorregiao.{field} AS meso_{field}"
            for field in ("id", "nome")
        ),
        "_source_file",
    )
    region_columns = (
        f"regiao.{field} AS regiao_{field}" for field in ("id", "sigla", "nome")
    )
    flat_states = states.selectExpr(
        "'state' AS geo_level", "id", "nome", "sigla", *region_columns, "_source_file"
    )
    combined_df = flat_municipalities.unionByName(flat_states, allowMissingColumns=True)
    return combined_df.selectExpr("* EXCEPT (_source_file)", "_source_file")
