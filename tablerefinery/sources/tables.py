"""Raw tables of the literacy warehouse, each stored as a file or folder at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablerefinery.functions.names import escape_glob_path

TARGET_YEARS = range(2024, 2031)
TARGETS = tuple(f"meta_final_{year}" for year in TARGET_YEARS)
# The literacy rate, the yearly targets and the share of pupils assessed, all in percent.
MEASURES = ("pc_aluno_alfabetizado", *TARGETS, "pc_avaliados_lp")
INDEX_EDITIONS = range(2017, 2026, 2)

_SHEET_ROW_SCHEMA = (
    "file_no bigint, sheet_row bigint, source_file string, landed_at timestamp"
)
_LANDED_FILE_SCHEMA = (
    "nome string, modified_at timestamp, size_bytes bigint, content binary"
)
_RAW_MEASURES_SCHEMA = ", ".join(f"{measure} string" for measure in MEASURES)
_RAW_EDITIONS_SCHEMA = ", ".join(f"vl_{edition} string" for edition in INDEX_EDITIONS)

SCHEMAS = {
    "source_manifest": "entry_no bigint, nome string, url string",
    "bronze_files": _LANDED_FILE_SCHEMA,
    "context_files": _LANDED_FILE_SCHEMA,
    "extracted_files": "folder string, member_path string, size_bytes bigint, written_at timestamp",
    "municipal_results": f"""{_SHEET_ROW_SCHEMA}, ano string, co_uf string, sg_uf string, co_municipio string,
        no_municipio string, no_tp_rede string, {_RAW_MEASURES_SCHEMA},
        extras array<struct<header: string, kind: string, cell: string>>""",
    "state_results": f"""{_SHEET_ROW_SCHEMA}, ano string, co_uf string, sg_uf string, no_tp_rede string,
        {_RAW_MEASURES_SCHEMA}""",
    "pupil_results": """record_no bigint, received_at timestamp, ano int, id_aluno bigint, co_uf bigint,
        co_municipio string, id_escola bigint, no_tp_rede string, in_presenca int, vl_peso double,
        vl_proficiencia double, in_alfabetizado int""",
    "federal_states": """id bigint, sigla string, nome string,
        regiao struct<id: bigint, sigla: string, nome: string>""",
    "municipalities": """co_municipio string, nome string, co_uf bigint,
        microrregiao struct<id: bigint, nome: string, mesorregiao: struct<id: bigint, nome: string>>""",
    "municipal_stats": """line_no bigint, d1c string, d1n string, d2c string, d2n string, d3c string,
        mn string, v string""",
    "socio_levels": """line_no bigint, co_municipio string, no_tp_rede string, localizacao string,
        qt_alunos string, media_nivel string""",
    "school_index": f"line_no bigint, co_municipio string, no_tp_rede string, {_RAW_EDITIONS_SCHEMA}",
    "dq_history": """table_name string, rule string, status string, records_checked bigint, failures bigint,
        run_at timestamp""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(table_path(data_dir, name))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow so that later actions need no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(table_path(escape_glob_path(str(data_dir)), "{" + name + "}"))
