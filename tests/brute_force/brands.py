"""Brute-force reference implementations of the brand jobs. Tables are lists of dicts in ``row_id`` order."""

from collections import Counter
from itertools import combinations, count

from tests.brute_force.text import (
    NARROW_PLACEHOLDER_PATTERN,
    best,
    cluster_key,
    group_by,
    has_placeholder,
    match_key,
    token_overlap,
    token_set,
)

# Master table columns, descriptive feed columns, and stop words excluded from cluster labels.
MASTER_COLUMNS = ("brand_alias", "clean_brand", "advertiser")
DESCRIPTIVE_COLUMNS = "feed_advertiser feed_brand brand_id raw_brand brand legal_name advertiser_id advertiser".split()
LABEL_STOP_WORDS = (
    "NOT CLASSIFIED UNCLASSIFIED SIN CLASIFICAR NO SET UNDEFINED N A NA".split()
)


def select_columns(row, *names):
    return {name: row[name] for name in names}


def index(master):
    """Deduplicate the master by alias key, then index the first row per alias, clean brand and advertiser key."""

    def first_row_per_key(rows, column):
        return {
            key: group[0]
            for key, group in group_by(rows, lambda row: match_key(row[column])).items()
            if key
        }

    deduplicated = first_row_per_key(master, "brand_alias").values()
    return {
        kind: first_row_per_key(deduplicated, column)
        for kind, column in zip(("alias", "clean", "advertiser"), MASTER_COLUMNS)
    }


def build_match_scopes(master):
    master_index = index(master)
    return {
        "brand": master_index["clean"] | master_index["alias"],
        "advertiser": master_index["advertiser"],
    }


def aggregate_variants(feed):
    valid_rows = [
        row for row in feed if not has_placeholder(row["feed_brand"], row["advertiser"])
    ]
    return [
        {
            "brand_key": key,
            **{
                column: next(
                    (
                        row[column]
                        for row in rows
                        if row[column] is not None and row[column] == row[column]
                    ),
                    None,
                )
                for column in DESCRIPTIVE_COLUMNS
            },
            "n": len(rows),
            "advertiser_key": match_key(
                rows[0]["advertiser"] or rows[0]["feed_advertiser"]
            ),
        }
        for key, rows in group_by(
            valid_rows, lambda row: match_key(row["feed_brand"])
        ).items()
    ]


def find_best_matches(brands, master, threshold=90):
    matches = []
    for scope, lookup in build_match_scopes(master).items():
        candidates = sorted(lookup)
        for name in {brand[f"{scope}_key"] for brand in brands} - lookup.keys():
            if best_match := best(name, candidates, token_set, threshold):
                n_shared, jaccard = token_overlap(name, best_match[0])
                result = {
                    "score": int(best_match[1]),
                    "accepted": n_shared > 1 or jaccard >= 0.5,
                }
                matches.append(
                    {
                        "match_scope": scope,
                        "name_key": name,
                        "winner_key": best_match[0],
                        **result,
                    }
                )
    return matches


def match_brands(brands, master, threshold=90, guard=True):
    scopes = build_match_scopes(master)
    matches = {
        (scope, key): ("exact", 100, key) for scope in scopes for key in scopes[scope]
    } | {
        (row["match_scope"], row["name_key"]): (
            "fuzzy",
            row["score"],
            row["winner_key"],
        )
        for row in find_best_matches(brands, master, threshold)
        if row["accepted"] or not guard
    }

    def resolve_match(brand):
        scope = next(
            (scope for scope in scopes if (scope, brand[f"{scope}_key"]) in matches),
            None,
        )
        match_type, score, key = (
            matches[scope, brand[f"{scope}_key"]] if scope else ("none", 0, None)
        )
        master_row = scopes[scope][key] if scope else None
        return brand | {
            "match_scope": scope,
            "match_type": match_type,
            "score": score,
            "master_alias": master_row["brand_alias"] if scope == "brand" else "",
            "clean_brand": master_row["clean_brand"] if scope == "brand" else "",
            "master_advertiser": master_row["advertiser"] if scope else "",
            "matched_brand_key": key if scope == "brand" else None,
            "matched_advertiser_key": key if scope == "advertiser" else None,
            "new_variant": (scope, match_type) == ("brand", "fuzzy"),
            "decision": "COINCIDE" if scope else "NUEVO/REVISAR",
            "label": {"exact": "EXACTA", "fuzzy": "FUZZY", "none": "SIN MATCH"}[
                match_type
            ],
        }

    return [resolve_match(brand) for brand in brands]


def to_alias_row(match):
    return dict(
        zip(
            MASTER_COLUMNS,
            (match["feed_brand"], match["clean_brand"], match["master_advertiser"]),
        )
    )


def learn_aliases_to_fixpoint(brands, master):
    learned = []
    for round_no in count(1):
        new_variants = sorted(
            (row for row in match_brands(brands, master) if row["new_variant"]),
            key=lambda row: row["brand_key"],
        )
        if not new_variants:
            return learned
        master = master + [to_alias_row(row) for row in new_variants]
        learned += [
            select_columns(row, "brand_key", "score", "clean_brand")
            | {
                "round_no": round_no,
                "via_key": row["matched_brand_key"],
                "advertiser": row["master_advertiser"],
            }
            for row in new_variants
        ]


def alias_matches(feed, master):
    aliases = index(master)["alias"]
    brand_names = [
        row["feed_brand"]
        for row in feed
        if not has_placeholder(row["feed_brand"], pattern=NARROW_PLACEHOLDER_PATTERN)
    ]

    def resolve_match(key, variants):
        best_match = (key, 100) if key in aliases else best(key, aliases, token_set, 90)
        return {
            "brand_key": key,
            "raw_brand": (variants[0] or "").strip(),
            "n": len(variants),
            "match_type": (
                "exact" if key in aliases else "fuzzy" if best_match else "none"
            ),
            "score": best_match and int(best_match[1]),
            "near_score": None,
            **(
                select_columns(aliases[best_match[0]], *MASTER_COLUMNS)
                if best_match
                else dict.fromkeys(MASTER_COLUMNS, "")
            ),
            "decision": "COINCIDE" if best_match else "NUEVO/REVISAR",
        }

    return [
        resolve_match(key, variants)
        for key, variants in group_by(brand_names, match_key).items()
    ]


def build_clustering_pool(feed, match_table):
    unmatched_brands = [
        select_columns(row, "brand_key", "feed_advertiser", "feed_brand")
        | {"origin": "nuevo_revisar", "row_id": None, "weight": row["n"]}
        for row in sorted(match_table, key=lambda row: row["brand_key"])
        if not row["match_scope"]
    ]
    placeholder_rows = [
        select_columns(row, "row_id", "feed_advertiser")
        | {"origin": "not_classified", "brand_key": None, "weight": 1}
        | {"feed_brand": next(name.strip() for name in names if name and name.strip())}
        for row in feed
        if has_placeholder(
            *(names := (row["feed_brand"], row["raw_brand"], row["brand"]))
        )
    ]
    return [
        row | {"cluster_key": key}
        for row in unmatched_brands + placeholder_rows
        if (key := cluster_key(row["feed_brand"]))
    ]


def assign_leaders(weights, is_similar):
    """Assign each name, in descending weight order, to the first similar leader, or make it a new leader."""
    assignments, leaders = {}, []
    for name in sorted(weights, key=lambda name: (-weights[name], name)):
        assignments[name] = next(
            (leader for leader in leaders if is_similar(leader, name)), name
        )
        if assignments[name] == name:
            leaders.append(name)
    return assignments


def cluster_brands(pool):
    rows_by_key = group_by(pool, lambda row: row["cluster_key"])
    weights = {
        key: sum(row["weight"] for row in rows) for key, rows in rows_by_key.items()
    }
    return [
        {
            "cluster_key": key,
            "raw_brand": rows_by_key[key][0]["feed_brand"],
            "weight": weights[key],
            "leader_key": leader,
        }
        for key, leader in assign_leaders(
            weights, lambda left, right: token_set(left, right, 90) >= 90
        ).items()
    ]


def labels(clustered):
    def summarize_cluster(leader, members):
        member_counts, weights = Counter(), Counter()
        for member in members:
            words = set(member["cluster_key"].split()).difference(LABEL_STOP_WORDS)
            member_counts.update(words)
            weights.update(dict.fromkeys(words, member["weight"]))
        frequent_words = sorted(
            (-weights[word], word)
            for word in member_counts
            if 5 * member_counts[word] >= 3 * len(members)
        )
        label_words = [
            word for word in member_counts if member_counts[word] == len(members)
        ] or [word for _, word in frequent_words[:3]]
        suggestion = members[0]["raw_brand"].title()
        return {
            "leader_key": leader,
            "members": len(members),
            "weight": sum(member["weight"] for member in members),
            "label": " ".join(sorted(label_words)).title() or suggestion,
            "suggestion": suggestion,
        }

    return [
        summarize_cluster(*cluster)
        for cluster in group_by(clustered, lambda row: row["leader_key"]).items()
    ]


def find_similar_pairs(feed):
    keys = sorted({cluster_key(row["feed_brand"]) for row in feed})
    return [
        {"key_a": key_a, "key_b": key_b, "score": score}
        for key_a, key_b in combinations(keys, 2)
        if (score := token_set(key_a, key_b, 90)) >= 90
    ]
