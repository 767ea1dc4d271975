"""Look up registry ids through recorded or live web searches.

Callers pass query *variants*: the ``query_text`` values for each search case, ordered by ``variant_no``. A case
is identified by its key columns. The result is the first id that a sequence of stages finds for each case.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from concilio.functions.titles import TITLE_ID_PATTERNS, extract_title_id
from concilio.operators.aggregates import value_counts
from concilio.operators.lookup import equi_join
from concilio.services.calls import LiveService
from concilio.sources.paths import is_write_complete
from concilio.sources.tables import SCHEMAS
from concilio.sources.warehouse import empty_table
from concilio.workspace import checkpoint

# A query targets the registry either by its site name or with a site filter on its title pages.
SITE_NAME = "TITLES"
SITE_FILTER = "site:titles.example/title"


@dataclass(frozen=True)
class Stage:
    """One search attempt against a provider, with limits on the result rank and the number of variants."""

    provider: str
    attempt: int
    max_rank: int
    max_variants: int | None = None


class Search(Protocol):
    def first_ids(
        self,
        variants: DataFrame,
        keys: Sequence[str],
        stages: Sequence[Stage],
        id_rule: str,
    ) -> DataFrame:
        """Return matched cases with ``external_id``, ``provider``, ``attempt``, ``variant_no`` and ``result_rank``.

        Selects the first match per case, ordered by stage, variant, rank and id, all ascending.
        """


@dataclass(frozen=True)
class RecordedSearch:
    """Replays searches from a ``search_results`` table, evaluating all stages in a single join."""

    results: DataFrame

    def ids_by_rule(self) -> DataFrame:
        """Return each distinct URL with its result count and the id extracted by each rule."""
        url_counts = value_counts(self.results, "url", keep_null=False)
        return url_counts.withColumns(
            {f"id_{rule}": extract_title_id("url", rule) for rule in TITLE_ID_PATTERNS}
        )

    def first_ids(
        self,
        variants: DataFrame,
        keys: Sequence[str],
        stages: Sequence[Stage],
        id_rule: str,
    ) -> DataFrame:
        stage_exprs = [
            when(
                (col("provider") == stage.provider)
                & expr(
                    f"attempt = {stage.attempt} AND result_rank BETWEEN 1 AND {stage.max_rank}"
                ),
                expr(
                    f"struct({stage_index} AS number, int({stage.max_variants or 'NULL'}) AS max_variants)"
                ),
            )
            for stage_index, stage in enumerate(stages)
        ]
        # Keep one hit per query and stage so that a query with many results cannot fan out the join.
        top_hits = (
            self.results.withColumns(
                {
                    "stage": coalesce(*stage_exprs),
                    "external_id": extract_title_id("url", id_rule),
                }
            )
            .filter("stage IS NOT NULL AND external_id IS NOT NULL")
            .groupBy("query_text", "stage")
            .agg(
                expr("min(struct(result_rank, external_id, provider, attempt)) AS hit")
            )
        )
        return (
            variants.join(top_hits, "query_text")
            .filter("variant_no <= coalesce(stage.max_variants, variant_no)")
            .groupBy(*keys)
            .agg(expr("min(struct(stage.number, variant_no, hit.*)) AS best"))
            .select(
                *keys,
                "best.external_id",
                "best.provider",
                "best.attempt",
                "best.variant_no",
                "best.result_rank",
            )
        )


@dataclass(frozen=True)
class LiveSearch:
    """Sends searches to ``providers``, each a function that maps a query to its result URLs in rank order.

    A variant is sent only for cases still unresolved after all earlier stages and variants. Responses
    are logged under ``log_dir``, and a completed search is never repeated.
    """

    providers: Mapping[str, Callable[[str], Sequence[str]]]
    log_dir: str
    calls_per_minute: int = 60

    def first_ids(
        self,
        variants: DataFrame,
        keys: Sequence[str],
        stages: Sequence[Stage],
        id_rule: str,
    ) -> DataFrame:
        checkpointed = checkpoint(variants, most="coalesce(max(variant_no), 0)")
        unresolved = checkpointed.frame
        results = empty_table(variants.sparkSession, SCHEMAS["search_results"])
        for stage in stages:
            service = self._service(variants.sparkSession, stage)
            max_variant_no = checkpointed.measures["most"]
            for variant_no in range(
                1, min(max_variant_no, stage.max_variants or max_variant_no) + 1
            ):
                queries = unresolved.filter(f"variant_no = {variant_no}")
                service.ask(queries.selectExpr("query_text AS request"))
                matches = RecordedSearch(
                    _parse_search_results(service, stage)
                ).first_ids(queries, keys, [stage], id_rule)
                unresolved = checkpoint(
                    equi_join(unresolved, matches, keys, "left_anti", null_safe=True)
                ).frame
            results = results.unionByName(_parse_search_results(service, stage))
        return RecordedSearch(results).first_ids(
            checkpointed.frame, keys, stages, id_rule
        )

    def _service(self, spark: SparkSession, stage: Stage) -> LiveService:
        search_fn = self.providers[stage.provider]
        return LiveService(
            spark,
            lambda query_text: (200, json.dumps(list(search_fn(query_text)))),
            f"{self.log_dir}/{stage.provider}{stage.attempt}",
            self.calls_per_minute,
            max_attempts=1,
        )


def run_resumable_lookup(
    cases: DataFrame, path: str, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Left-join the distinct ``cases`` to their ``lookup_fn`` results, persisting the output at ``path``.

    Cases saved by an earlier run, whether matched or not, are not looked up again.
    """
    spark, keys = cases.sparkSession, cases.columns
    is_resuming = is_write_complete(spark, path)
    pending = cases
    if is_resuming:
        pending = checkpoint(
            equi_join(
                cases, spark.read.parquet(path), keys, "left_anti", null_safe=True
            )
        ).frame
    new_results = equi_join(pending, lookup_fn(pending), keys, null_safe=True)
    new_results.write.mode("append").parquet(path)
    saved_results = spark.read.schema(new_results.schema).parquet(path)
    return (
        equi_join(saved_results, cases, keys, "left_semi", null_safe=True)
        if is_resuming
        else saved_results
    )


def _parse_search_results(service: LiveService, stage: Stage) -> DataFrame:
    return (
        service.calls()
        .filter("http_status = 200")
        .selectExpr(
            "request AS query_text",
            "posexplode(from_json(reply, 'array<string>')) AS (place, url)",
        )
        .selectExpr(
            "query_text",
            f"{stage.attempt} AS attempt",
            "place + 1 AS result_rank",
            "url",
        )
        .withColumn("provider", lit(stage.provider))
    )
