"""Schemas and readers for the input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared read schema for each input table, in DDL format.
SCHEMAS = {
    "ad_brands": """
        row_id bigint, feed_advertiser string, feed_brand string, brand_id double, raw_brand string,
        brand string, legal_name string, advertiser_id double, advertiser string, country string,
        ad_date date, currency string, spend decimal(16,2), loaded_at timestamp_ntz""",
    "brand_master": "row_id bigint, brand_alias string, clean_brand string, advertiser string",
    "title_lists": """
        row_id bigint, list_name string, title string, distributor string, genre string, studio string""",
    "titles": """
        title_id string, remapped_to string, title_type string, original_title string, release_year int,
        episode_info string, cast_members string, countries string, genres string,
        alternate_titles array<struct<title: string, region: string>>""",
    "people": "name_id string, full_name string",
    "programs": """
        program_id string, series_id string, program_ref bigint, season_ref bigint, series_ref bigint,
        content_class string, is_animated boolean, program_title string, release_year int,
        original_language string, country string, main_actor string, series_title string,
        episode_number int, season_number int, added_at timestamp_ntz""",
    "id_claims": """
        source_name string, external_id string, content_id string, product_id bigint,
        group_number bigint, product_number bigint""",
    "viewing": """
        view_id bigint, external_id string, title string, season int, release_year int, title_type string,
        platform string, country string, viewer_id bigint, minutes_viewed int, viewed_at timestamp_ntz,
        received_at timestamp_ntz""",
    "availability": """
        external_id string, season int, aired_date date, regional_release_date date, platform string,
        content_type string, data_date date, country string""",
    "search_results": "provider string, query_text string, attempt int, result_rank int, url string",
    "service_calls": """
        call_id bigint, service string, called_at timestamp_ntz, request string, http_status int,
        reply string""",
    "landing_files": """
        file_id bigint, folder string, file_name string, landed_at timestamp_ntz, file_text string""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz, l_shipmode string""",
}
# These tables come from spreadsheets and feeds with varying headers, so undeclared columns are read too.
_VARIABLE_SCHEMA_TABLES = ("ad_brands", "brand_master")


@dataclass(frozen=True)
class Tables:
    """Access the tables in a data folder by name: ``Tables(spark, data_dir)["viewing"]``.

    Columns missing from the files are omitted rather than read as null, so a job that needs one fails explicitly.
    """

    spark: SparkSession
    data_dir: str
    _schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that picks up both existing and new files."""
        reader = self.spark.readStream.schema(self._schema(name))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")

    def _schema(self, name: str) -> StructType:
        if name not in self._schemas:
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            stored_fields = {
                column.name.lower(): column
                for column in self._stored_schema(name) or declared_schema
            }
            matched_fields = [
                column
                for column in declared_schema
                if stored_fields.pop(column.name, None)
            ]
            self._schemas[name] = StructType(
                [*matched_fields, *stored_fields.values()]
                if name in _VARIABLE_SCHEMA_TABLES
                else matched_fields
            )
        return self._schemas[name]

    def _stored_schema(self, name: str) -> StructType | None:
        """Infer the schema from the Parquet files, or return None if there are no files yet."""
        try:
            return self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                return None
            raise
