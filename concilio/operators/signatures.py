"""Candidate generation and filtering shared by all similarity joins.

Each distinct name gets an ID and four 64-bit sketches. A join maps names to signatures, chosen so that
similar names share at least one, and equi-joins narrow fixed-width rows on the signature. The sketches are
compared inside the join condition, so nearly all false positives are pruned before they are materialized.
In that condition the two sides are aliased ``a`` and ``b``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, cycle
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright, transform, xxhash64

from concilio.functions.kernels import minhash_bands
from concilio.settings import HOT_SIGNATURE_ROWS, TILE_BYTES
from concilio.workspace import checkpoint, fits_broadcast

MAX_MASKS = 36

_NAMES_PER_TASK = 50_000
# Size of a signature row, excluding the characters of its name.
_SIGNATURE_ROW_BYTES = 88
# The probe side is streamed, so a tile can take this many times more probe data than index data.
_PROBES_PER_INDEX = 8
_SAMPLED_ROWS_PER_SPLIT = 256
_NUM_CHAR_CLASSES = 32
# Characters by descending frequency in names. The order only balances the masks; it does not affect recall.
_CHARS_BY_FREQUENCY = "AEORINSLTUCDMP BGVFZHJKQYXW"

# Character counts in 32 classes, each a four-bit unary counter: every occurrence sets one more bit.
_CHAR_SKETCHES = {
    f"letters_{half}": f"""
        aggregate(filter(codes, code -> code % 2 = {half}), 0L, (tallies, code) ->
            tallies | ((shiftleft(tallies, 1) | {0x1111111111111111}L) & shiftleft(15L, (code - {half}) * 2)))"""
    for half in range(2)
}
# A 128-bit bitmap of a name's hashed character bigrams. The name is padded with a space at both ends,
# so its bigrams do not depend on token order.
_BIGRAM_SKETCHES = {f"pairs_{half}": f"""
        aggregate(filter(pair_hashes, pair -> pair & 1 = {half}), 0L, (seen, pair) ->
            seen | shiftleft(1L, shiftright(pair, 1)))""" for half in range(2)}
_BIGRAM_HASHES = "zip_with(array_prepend(codes, 32), array_append(codes, 32), (one, next) -> hash(one, next))"
# Both bigram sketches ORed into one, to shrink rows that are shuffled once per signature.
FOLDED_BIGRAM_SKETCH = f"{' | '.join(_BIGRAM_SKETCHES)} AS pairs"
# Strings in this length range saturate the small sketches but not the wide sketch.
_WIDE_FROM, _WIDE_TO = 48, 1024
# Each 64-bit word grows the join's generated method, and the JVM does not JIT-compile methods over 8,000 bytes.
_WIDE_SKETCH_WORDS = 24


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters: more ``bands`` increase recall, more ``rows`` make each band more selective."""

    bands: int
    rows: int

    def of(self, text: str) -> Column:
        """Return the array of band hashes for a text column."""
        return minhash_bands(text, self.bands, self.rows)


def validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 100:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 100, not {threshold}"
        )


def char_indel_filter(threshold: float) -> str:
    """Return a SQL predicate requiring enough shared characters for this indel score, regardless of token order."""
    return (
        f"{_max_overlap_sql(_CHAR_SKETCHES)} * 200D >= {threshold}D * (a.size + b.size)"
    )


def bigram_indel_filter(threshold: float) -> str:
    """Return a SQL predicate requiring enough shared bigrams for this indel score.

    It costs more than ``char_indel_filter`` but pays off at the lower thresholds used for titles.
    Deleting a character breaks two bigrams in its own string and one in the other.
    """
    min_lcs_length = f"ceil({threshold}D * (a.size + b.size) / 200)"
    return f"""
        {_min_missing_sql("a", "b", _BIGRAM_SKETCHES)} <= 2 * a.size + b.size - 3 * {min_lcs_length}
        AND {_min_missing_sql("b", "a", _BIGRAM_SKETCHES)} <= 2 * b.size + a.size - 3 * {min_lcs_length}"""


def containment_filter(threshold: float) -> str:
    """Return a SQL predicate for whether shared tokens could reach the threshold against the shorter name."""
    return f"{_max_overlap_sql(_CHAR_SKETCHES)} * {200 - threshold}D >= {threshold}D * least(a.size, b.size)"


def folded_indel_filter(threshold: float) -> str:
    """Return the equivalent of ``char_indel_filter`` for ``FOLDED_BIGRAM_SKETCH``.

    Each deleted character changes at most three bigrams.
    """
    return f"bit_count(a.pairs ^ b.pairs) <= 3 * floor((a.size + b.size) * {1 - threshold / 100}D + 1e-6)"


def folded_containment_filter(threshold: float) -> str:
    """Return the equivalent of ``containment_filter`` for ``FOLDED_BIGRAM_SKETCH``.

    An unshared token, including its space, has as many characters as bigrams.
    """
    return f"{_max_overlap_sql(['pairs'])} * {200 - threshold}D >= {threshold}D * least(a.size, b.size)"


def with_wide_sketch(texts_df: DataFrame) -> DataFrame:
    """Add a ``wide`` sketch for each long ``text``: one bit per bigram occurrence, with collisions counted in ``lost``."""
    bigram_hashes = "transform(sequence(1, length(text) + 1), start -> hash(substr(' ' || text || ' ', start, 2)))"
    bit_index = f"pmod(hash(pair, nth - array_position(_pairs, pair)), {64 * _WIDE_SKETCH_WORDS})"
    word_template = "aggregate(filter(_places, bit -> bit div 64 = {}), 0L, (seen, bit) -> seen | shiftleft(1L, bit))"
    word_fields = ", ".join(
        f"coalesce({word_template.format(i)}, 0) AS w{i}"
        for i in range(_WIDE_SKETCH_WORDS)
    )
    sketch = f"struct({word_fields}, size(_pairs) - size(_places) AS lost)"
    return (
        texts_df.selectExpr(
            "*",
            f"IF(length(text) BETWEEN {_WIDE_FROM} AND {_WIDE_TO}, sort_array({bigram_hashes}), NULL) _pairs",
        )
        .selectExpr(
            "*",
            f"array_distinct(transform(_pairs, (pair, nth) -> {bit_index})) AS _places",
        )
        .selectExpr(
            "* EXCEPT (_pairs, _places)", f"IF(_pairs IS NULL, NULL, {sketch}) AS wide"
        )
    )


def wide_sketch_filter(threshold: float) -> str:
    """Return a SQL predicate requiring long strings to share enough bigrams for an indel or containment match."""
    overlap = " + ".join(
        f"bit_count(a.wide.w{i} & b.wide.w{i})" for i in range(_WIDE_SKETCH_WORDS)
    )
    # A true match shares one more bigram than the corresponding bound, which absorbs any rounding error.
    indel_bound = f"(a.size + b.size) * {3 * threshold / 200 - 1}D"
    containment_bound = f"least(a.size, b.size) * {threshold / (200 - threshold)}D"
    has_min_overlap = f"{overlap} + least(a.wide.lost, b.wide.lost) >= least({indel_bound}, {containment_bound})"
    return f"(a.wide IS NULL OR b.wide IS NULL OR {has_min_overlap})"


@dataclass(frozen=True)
class NameIndex:
    """The distinct ``name`` values on one side of a join, checkpointed for reuse across joins.

    Each row has the ``block`` columns, an ``id``, the ``text`` to compare, its ``size`` and the sketches.
    """

    stored: Checkpoint
    block: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, block: Sequence[str]) -> NameIndex:
        """Build an index that compares names verbatim."""
        names_df = rows.select(*block, "name").filter("name IS NOT NULL").distinct()
        return cls.of_texts(
            repartition_for_compute(names_df, 0, xxhash64("name")).withColumn(
                "text", col("name")
            ),
            block,
        )

    @classmethod
    def of_texts(cls, texts_df: DataFrame, block: Sequence[str]) -> NameIndex:
        """Build an index from distinct names that already have a ``text`` column. Extra columns are preserved."""
        sketches_df = (
            texts_df.selectExpr(
                "*",
                "transform(array_remove(split(text, ''), ''), letter -> ascii(letter)) AS codes",
            )
            .selectExpr("*", f"{_BIGRAM_HASHES} AS pair_hashes")
            .selectExpr(
                "monotonically_increasing_id() AS id",
                "* EXCEPT (codes, pair_hashes)",
                "length(text) AS size",
                *(
                    f"{sql} AS {name}"
                    for name, sql in (_CHAR_SKETCHES | _BIGRAM_SKETCHES).items()
                ),
            )
        )
        return cls(
            checkpoint(sketches_df, characters="coalesce(sum(size + 1), 0)"), block
        )

    @property
    def all(self) -> DataFrame:
        return self.stored.frame

    @property
    def count(self) -> int:
        return self.stored.rows

    @property
    def characters(self) -> int:
        return self.stored.measures["characters"]

    def among(self, subset: Checkpoint, how: str = "left_semi") -> NameIndex:
        """Filter the index to the names in ``subset``, or exclude them with 'left_anti'."""
        return replace(
            self,
            stored=self.stored.part(
                self.all.join(subset.hint().select("name"), "name", how)
            ),
        )

    def signed(self, rows: DataFrame, key_sql: str, *extra_cols: str) -> DataFrame:
        """Project rows derived from this index to a ``signature`` over ``key_sql`` and the columns the join compares."""
        signature = f"xxhash64({', '.join([*self.block, key_sql])}) AS signature"
        return rows.selectExpr(
            signature, "id", "size", *_CHAR_SKETCHES, *_BIGRAM_SKETCHES, *extra_cols
        )


def resolve_pair_names(
    pairs_df: DataFrame, left: NameIndex, right: NameIndex
) -> DataFrame:
    """Deduplicate ``left_id``/``right_id`` pairs and resolve them to block columns, ``left_name`` and ``right_name``."""

    def build_lookup(index: NameIndex, prefix: str) -> DataFrame:
        return index.stored.hint(
            index.all.selectExpr(
                f"id AS {prefix}_id", *index.block, f"name AS {prefix}_name"
            )
        )

    return (
        repartition_for_compute(
            pairs_df, left.count + right.count, "left_id", "right_id"
        )
        .distinct()
        .join(build_lookup(left, "left"), "left_id")
        .join(build_lookup(right, "right"), ["right_id", *left.block])
        .select(*left.block, "left_name", "right_name")
    )


def build_char_count_masks(max_edits: int) -> list[tuple[int, int]]:
    """Build masks over the two character sketches so that strings within ``max_edits`` agree under at least one.

    The character classes are partitioned into ``max_edits + k`` groups. An edit affects one group, so at least ``k``
    groups are unchanged, and there is a mask for every combination of ``k`` (Arasu, Ganti and Kaushik 2006).
    """
    valid_ks = [
        k
        for k in (1, 2, 3)
        if max_edits + k <= _NUM_CHAR_CLASSES and comb(max_edits + k, k) <= MAX_MASKS
    ]
    if not valid_ks:
        return [(0, 0)]
    groups = [[0, 0] for _ in range(max_edits + max(valid_ks))]
    classes_by_frequency = dict.fromkeys(
        [
            *(ord(char) % _NUM_CHAR_CLASSES for char in _CHARS_BY_FREQUENCY),
            *range(_NUM_CHAR_CLASSES),
        ]
    )
    for char_class, group in zip(classes_by_frequency, cycle(groups + groups[::-1])):
        group[char_class % 2] |= 15 << char_class // 2 * 4
    masks = (
        map(sum, zip(*combination))
        for combination in combinations(groups, max(valid_ks))
    )
    return [tuple(bits - (bits >> 63 << 64) for bits in mask) for mask in masks]


def estimate_signature_counts(
    signatures_df: DataFrame, sample_interval: int
) -> DataFrame:
    """Estimate the row count (``holders``) per ``signature`` by sampling one in every ``sample_interval`` names.

    Spark computes signatures only for the sampled names.
    """
    sample_df = signatures_df.filter(f"pmod(xxhash64(id), {sample_interval}) = 0")
    return sample_df.groupBy("signature").agg(
        expr(f"count(*) * {sample_interval} AS holders")
    )


def join_on_signature(
    index_df: DataFrame, probe_df: DataFrame, condition: str, max_index_rows: float
) -> DataFrame:
    """Join ``index_df`` (aliased ``a``) and ``probe_df`` (aliased ``b``) on signature and ``condition``.

    A small index is broadcast, so the probe side is not shuffled. Otherwise each hot signature is salted across
    the rows and columns of a grid, one task per cell. An inaccurate skew estimate only affects performance.
    """
    spark = index_df.sparkSession
    join_keys = ["signature"]
    if fits_broadcast(spark, max_index_rows * 8 * (len(index_df.columns) + 1)):
        index_df = broadcast(index_df)
    else:
        skew_threshold = HOT_SIGNATURE_ROWS.of(spark)
        counts_df = estimate_signature_counts(
            index_df, max(1, skew_threshold // _SAMPLED_ROWS_PER_SPLIT)
        )
        splits_df = counts_df.selectExpr(
            "signature", f"int(ceil(holders / {skew_threshold})) AS splits"
        )
        hot_signatures = checkpoint(splits_df.filter("splits > 1"))
        if hot_signatures.rows:
            index_df = _salt_hot_signatures(
                index_df, hot_signatures.hint(), "grid_row", "grid_column"
            )
            probe_df = _salt_hot_signatures(
                probe_df, hot_signatures.hint(), "grid_column", "grid_row"
            )
            join_keys += ["grid_row", "grid_column"]
        # Force a sort-merge join: Spark underestimates the size of the exploded sides and might broadcast one.
        index_df = index_df.hint("merge")
    key_condition = " AND ".join(f"a.{key} = b.{key}" for key in join_keys)
    return probe_df.alias("b").join(
        index_df.alias("a"), expr(f"{key_condition} AND {condition}")
    )


@dataclass(frozen=True)
class SignatureFamilies:
    """The signatures of one join side's ``names``, grouped into families.

    ``rows`` has one row per name and ``family``, with its signature count in ``signs``. ``expand`` explodes such a
    row into one row per ``sign``. Signatures are joined only within the same family.
    """

    names: NameIndex
    rows: DataFrame
    expand: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_bands(
        cls, names: NameIndex, minhash: MinHash, index: NameIndex
    ) -> SignatureFamilies:
        """Group MinHash bands into families of as many bands as fit in one tile for all names in ``index``.

        Band hashes are truncated to 32 bits, which is enough to distinguish them.
        """
        band_bytes = max(1, index.count * _SIGNATURE_ROW_BYTES + index.characters)
        bands_per_family = max(
            1, min(minhash.bands, TILE_BYTES.of(names.all.sparkSession) // band_bytes)
        )
        families_df = (
            names.all.withColumn("bands", minhash.of("text"))
            .withColumn(
                "bands",
                transform("bands", lambda band: shiftright(band, 32).cast("int")),
            )
            .selectExpr(
                "*",
                f"explode(sequence(1, {minhash.bands}, {bands_per_family})) AS family",
            )
            .withColumn(
                "signs",
                expr(f"least({bands_per_family}, {minhash.bands + 1} - family)"),
            )
            .withColumn("bands", expr("slice(bands, family, signs)"))
        )

        def explode_bands(df: DataFrame) -> DataFrame:
            exploded_df = df.selectExpr("*", "posexplode_outer(bands) AS (nth, band)")
            return exploded_df.withColumn("sign", xxhash64("nth", "band"))

        return cls(names, families_df, explode_bands)

    def signed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return self.names.signed(
            self.expand(rows), "family, sign", *self.names.block, "name", *extra_cols
        )


def join_by_signature_family(
    index: SignatureFamilies,
    probes: SignatureFamilies,
    condition: str,
    max_index_rows: float,
    *extra_cols: str,
) -> DataFrame:
    """Join like ``join_on_signature``, but generate signatures after the shuffle. Suited to names with many signatures.

    Each family is partitioned into a grid of tiles, one task per tile, which also splits its hot signatures.
    Both sides keep their ``name`` column.
    """
    sides = (index.names, probes.names)
    join_keys = ["signature", *index.names.block]
    avg_name_bytes = max(names.characters / max(names.count, 1) for names in sides)
    if fits_broadcast(
        index.rows.sparkSession,
        max_index_rows * (_SIGNATURE_ROW_BYTES + avg_name_bytes),
    ):
        build_df = broadcast(index.signed(index.rows, *extra_cols))
        probe_df = probes.signed(probes.rows)
    else:
        tiled_index_df, tiled_probe_df = _partition_by_tile(index.rows, probes.rows)
        build_df = index.signed(tiled_index_df, "tile", *extra_cols).hint(
            "shuffle_hash"
        )
        probe_df = probes.signed(tiled_probe_df, "tile")
        join_keys.append("tile")
    key_condition = " AND ".join(f"a.{key} = b.{key}" for key in join_keys)
    return probe_df.alias("b").join(
        build_df.alias("a"), expr(f"{key_condition} AND {condition}")
    )


def repartition_for_compute(
    rows: DataFrame, num_names: int, *keys: Column | str
) -> DataFrame:
    """Repartition by core count and ``num_names`` rather than data size, as these rows are small but CPU-intensive."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, num_names // _NAMES_PER_TASK), *keys)


def _min_missing_sql(side: str, other: str, sketches: Iterable[str]) -> str:
    """Return SQL for a lower bound on the number of sketched items in ``side`` that are missing from ``other``."""
    return (
        "("
        + " + ".join(f"bit_count({side}.{name} & ~{other}.{name})" for name in sketches)
        + ")"
    )


def _max_overlap_sql(sketches: Iterable[str]) -> str:
    return f"least(a.size - {_min_missing_sql('a', 'b', sketches)}, b.size - {_min_missing_sql('b', 'a', sketches)})"


def _salt_hot_signatures(
    signatures_df: DataFrame, hot_df: DataFrame, salt_axis: str, replicate_axis: str
) -> DataFrame:
    return signatures_df.join(hot_df, "signature", "left").selectExpr(
        *signatures_df.columns,
        f"pmod(hash(id), coalesce(splits, 1)) AS {salt_axis}",
        f"explode(sequence(0, coalesce(splits, 1) - 1)) AS {replicate_axis}",
    )


def _partition_by_tile(
    index_df: DataFrame, probe_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by ``tile`` so that an index row and a probe row of one family share exactly one tile."""
    spark = index_df.sparkSession
    tile_bytes = TILE_BYTES.of(spark)
    num_cores = spark.sparkContext.defaultParallelism

    def estimate_family_bytes(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("family").agg(
            expr(
                f"sum(signs * ({_SIGNATURE_ROW_BYTES}D + octet_length(name))) AS {output_col}"
            )
        )

    # A family gets its share of the cores even if it would fit into one tile.
    core_share_sql = f"{num_cores} * built * streamed / sum(built * streamed) OVER ()"
    grid_columns_sql = f"greatest(streamed / {_PROBES_PER_INDEX * tile_bytes}, {core_share_sql} / grid_rows)"
    grids = checkpoint(
        estimate_family_bytes(index_df, "built")
        .join(estimate_family_bytes(probe_df, "streamed"), "family")
        .selectExpr("*", f"int(ceil(built / {tile_bytes})) AS grid_rows")
        .selectExpr(
            "family", "grid_rows", f"int(ceil({grid_columns_sql})) AS grid_columns"
        )
        .selectExpr(
            "*",
            "int(sum(grid_rows * grid_columns) OVER (ORDER BY family)) - 1 AS last_tile",
        ),
        tiles="coalesce(max(last_tile), 0) + 1",
        last_family="coalesce(max(family), 0)",
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        return (
            df.filter(col("family") <= grids.measures["last_family"])
            .join(grids.hint(), "family")
            .selectExpr(
                "*",
                f"pmod(hash(id), {salt_axis}s) AS {salt_axis}",
                f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
            )
            .selectExpr(
                *df.columns, "last_tile - grid_row * grid_columns - grid_column AS tile"
            )
            .repartitionById(grids.measures["tiles"], "tile")
        )

    return assign_tiles(index_df, "grid_row", "grid_column"), assign_tiles(
        probe_df, "grid_column", "grid_row"
    )
