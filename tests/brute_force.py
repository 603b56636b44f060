"""Single-machine reference implementations for verifying Spark jobs that cannot be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

REG = 0.16

Vectors = dict[int, np.ndarray]


def filter_complete_rows(rows: Iterable[dict], *extra_cols: str) -> list[dict]:
    return [
        row
        for row in rows
        if all(
            row[name] is not None
            for name in ("userid", "itemid", "rating", *extra_cols)
        )
    ]


def split(ratings: Iterable[dict], *split_names: str) -> list[dict]:
    def get_split_name(idx: int) -> str:
        return (
            {"1": "validation", "2": "test"}.get(str(idx)[-1], "train")
            if idx > 0
            else "train"
        )

    return [
        row
        for row in filter_complete_rows(ratings, "idx")
        if get_split_name(row["idx"]) in split_names
    ]


def deduplicate_events(feed: Iterable[dict]) -> list[dict]:
    return list({event["event_id"]: event for event in feed}.values())


def group_by(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def vectors_by_id(rows: Iterable, key: str) -> Vectors:
    return {row[key]: np.array(row["features"], dtype=float) for row in rows}


def saved_model(tables: dict[str, list[dict]]) -> tuple[Vectors, Vectors]:
    return vectors_by_id(tables["user_factors"], "userid"), vectors_by_id(
        tables["item_factors"], "itemid"
    )


def fit_explicit(
    ratings: Iterable[dict], key: str, fixed_factors: Vectors, reg: float = REG
) -> Vectors:
    """Fit a ridge regression per id, solved as an augmented ordinary least-squares problem."""
    fixed_key = "itemid" if key == "userid" else "userid"
    factors = {}
    for entity_id, rows in group_by(
        (row for row in ratings if row[fixed_key] in fixed_factors), key
    ).items():
        design = np.array([fixed_factors[row[fixed_key]] for row in rows])
        penalty = math.sqrt(reg * len(rows)) * np.eye(design.shape[1])
        targets = [row["rating"] for row in rows] + [0] * design.shape[1]
        factors[entity_id] = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    return factors


def fit_implicit(
    pairs: set[tuple[int, int]], fixed_factors: Vectors, reg: float, alpha: float
) -> Vectors:
    """Fit a weighted regression for each left id in `pairs` over all fixed factors, observed or not."""
    design = np.array(list(fixed_factors.values()))
    factors = {}
    for entity_id in {entity_id for entity_id, _ in pairs}:
        observed = np.array(
            [(entity_id, fixed_id) in pairs for fixed_id in fixed_factors]
        )
        weighted = design.T * (1 + alpha * observed)
        factors[entity_id] = np.linalg.solve(
            weighted @ design + reg * observed.sum() * np.eye(12), weighted @ observed
        )
    return factors


def prediction_errors(
    ratings: Iterable[dict], users: Vectors, items: Vectors
) -> list[float]:
    scorable = (
        row for row in ratings if row["userid"] in users and row["itemid"] in items
    )
    return [
        users[row["userid"]] @ items[row["itemid"]] - row["rating"] for row in scorable
    ]


def rms(values: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(values))))


def best(
    query: np.ndarray, candidates: Vectors, k: int = 10, decimals: int = 12
) -> list[int]:
    return sorted(
        candidates,
        key=lambda entity_id: (
            -round(query @ candidates[entity_id], decimals),
            entity_id,
        ),
    )[:k]


def connected_components(
    edges: Iterable[tuple[int, int]],
) -> list[tuple[int, int, int, int]]:
    """Return each user with their component's minimum user id, user count and item count, using BFS."""
    neighbours = defaultdict(set)
    for userid, itemid in edges:
        neighbours["user", userid].add(("item", itemid))
        neighbours["item", itemid].add(("user", userid))
    results, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
            component = component | frontier
        unvisited -= component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        results += [
            (userid, min(users), len(users), len(component) - len(users))
            for userid in users
        ]
    return sorted(results)
