"""Naive single-machine reference implementations of the algorithms, used as test oracles."""

import json
import math
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np

from hearthlake.schema import LISTINGS_KEY, PAYLOAD_FIELDS


def group_by_key(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    edges_by_node = group_by_key(
        [*edges, *((dst, src) for src, dst in edges)], lambda edge: edge[0]
    )
    component_ids = {}
    for root in sorted(edges_by_node):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += [neighbour for _, neighbour in edges_by_node[node]]
    return component_ids


def haversine_metres(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))) + 0.5)


def sigma_clip(values):
    """Return the integers left by iterative three-sigma clipping and the number of iterations that removed outliers."""
    iterations = 0
    while len(values) > 1:
        exact_values = [Fraction(value) for value in values]
        mean, variance = statistics.mean(exact_values), statistics.variance(
            exact_values
        )
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    return values, iterations


def fit_additive_model(observations):
    """Return the least-squares fitted value per (location, category) from (location, category, value) observations."""
    levels = list({(factor, row[factor]) for row in observations for factor in (0, 1)})
    design_matrix = np.array(
        [[row[factor] == level for factor, level in levels] for row in observations],
        dtype=float,
    )
    effects = np.linalg.lstsq(
        design_matrix, [value for _, _, value in observations], rcond=1e-10
    )[0]
    return {
        (location, category): fitted
        for (location, category, _), fitted in zip(
            observations, design_matrix @ effects
        )
    }


def flatten_page(content):
    """Flatten a JSON page into one dict of columns per listing. Malformed or empty pages produce one all-null row."""
    try:
        page = json.loads(content)
    except ValueError:
        page = None
    listings = page.get(LISTINGS_KEY) if isinstance(page, dict) else None
    if not isinstance(listings, list) or not listings:
        listings = [None]
    return [
        {
            f.column: _cast_or_none((listing or {}).get(f.key), f.type)
            for f in PAYLOAD_FIELDS
        }
        for listing in listings
    ]


def _cast_or_none(value, sql_type):
    if value is None:
        return None
    if sql_type == "string":
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if sql_type == "array<string>":
        return (
            [_cast_or_none(element, "string") for element in value]
            if isinstance(value, list)
            else None
        )
    if sql_type == "double":
        return float(value) if type(value) in (int, float) else None
    limit = 2**31 if sql_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None
