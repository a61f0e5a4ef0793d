"""Group entities by spending mix with k-means, for fairer benchmarks than the mean of all.

MLlib's k-means draws its starting points per partition, so its groups change with the file layout,
and every restart takes dozens of passes. Here each restart gets its starting point from a weighted
sample, drawn by a hash of the name (a coreset; Bachem, Lucic and Krause, 2018). All restarts are
then refined and judged on all entities together, in a few shared passes with exact sums.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.models.profiles import (
    FUNCTION_CODES,
    as_matrix,
    code_names,
    sample_profiles,
    squared_distances,
)
from outlay.sources.store import write_table
from outlay.workspace import checkpointed, ship_with_tasks

ship_with_tasks(__name__)

_SAMPLE_SIZE = 1024
_RESTARTS = 12
_SAMPLE_STEPS = 30
_MAX_PASSES = 100

# Coordinates are added as multiples of 2**-40, so their sums do not depend on the order of rows.
_FIXED_POINT = 2.0**40


@dataclass(frozen=True)
class _Grouping:
    """The groups that some ``centres`` make of all profiles; empty groups have no mean."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    moved_share: float

    def separation(self) -> float:
        """The sum of squares between the groups. The greater it is, the less lies within them."""
        overall = np.average(self.means, axis=0, weights=self.sizes)
        return self.sizes @ np.square(self.means - overall).sum(axis=1)


def peer_groups(
    profiles: DataFrame, output_dir: str, k: int = 5, settled_share: float = 0.01
) -> DataFrame:
    """Each entity's ``peer_group`` and its ``distance`` from that group's mean profile.

    Refinement ends when at most ``settled_share`` of the entities are nearer to another group's
    mean. The means are stored as the table ``mean_profiles``.
    """
    profiles = checkpointed(profiles)
    centres, means = _fit(profiles, k, settled_share)
    codes = np.flatnonzero(means.any(axis=0))
    coordinates = pa.table(
        {
            "peer_group": np.repeat(np.arange(len(means), dtype=np.int32), len(codes)),
            "function_code": code_names(np.tile(codes, len(means))),
            "share": means[:, codes].ravel(),
        }
    )
    write_table(
        profiles.sparkSession.createDataFrame(coordinates),
        f"{output_dir}/mean_profiles",
    )
    return _assigned(profiles, centres, means).drop("profile")


def _fit(
    profiles: DataFrame, k: int, settled_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The centres that define the groups, and the mean profiles of those groups."""
    sample = as_matrix(sample_profiles(profiles, _SAMPLE_SIZE, salt=0)["profile"])
    if not len(sample):
        return sample, sample
    rough = _local_kmeans(sample, np.ones(len(sample)), k, seed=0)
    points, weights = _coreset(profiles, rough)
    starts = (
        np.unique(_local_kmeans(points, weights, k, no), axis=0)
        for no in range(_RESTARTS)
    )
    starts = list({centres.tobytes(): centres for centres in starts}.values())

    running, settled = _run_pass(profiles, starts, starts), []
    for _ in range(_MAX_PASSES):
        proposals = [_filled_up(profiles, run.means, k) for run in running]
        following = _run_pass(profiles, proposals, [run.centres for run in running])
        steps, running = zip(running, following), []
        for run, after in steps:
            is_whole = len(run.centres) == len(run.means) == len(after.centres)
            if is_whole and after.moved_share <= settled_share:
                settled.append(run)
            else:
                running.append(after)
        if not running:
            best = max(settled, key=_Grouping.separation)
            return best.centres, best.means
    raise RuntimeError(f"The peer groups did not settle in {_MAX_PASSES} passes.")


def _coreset(profiles: DataFrame, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sample that favours profiles far from the ``rough`` centres, and weights that undo this.

    A plain sample would miss a small, distant group, however much it adds to the error.
    """
    fitted = _assigned(profiles, rough, rough)
    # Narrowed to a float, the mean no longer shows the order in which the rows were added.
    mean_square = fitted.selectExpr("float(avg(distance * distance))").first()[0] or 1.0
    drawn = (
        fitted.withColumn("importance", 1 + F.col("distance") ** 2 / mean_square)
        .withColumn("priority", F.expr("importance / (1D + (xxhash64(entity) >>> 1))"))
        .orderBy(F.desc("priority"), "entity")
        .limit(_SAMPLE_SIZE)
        .toArrow()
    )
    threshold = (
        drawn["priority"][-1].as_py() * 2.0**63 if len(drawn) == _SAMPLE_SIZE else 0
    )
    return as_matrix(drawn["profile"]), np.maximum(
        1, threshold / drawn["importance"].to_numpy()
    )


def _local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    random = np.random.default_rng(seed)
    centres, odds = points[:0], weights
    while len(centres) < k and odds.any():
        centres = np.vstack([centres, random.choice(points, p=odds / odds.sum())])
        odds = weights * squared_distances(points, centres).min(axis=1)
    for _ in range(_SAMPLE_STEPS):
        groups = squared_distances(points, centres).argmin(axis=1)
        members = weights * (groups == np.unique(groups)[:, None])
        centres = members @ points / members.sum(axis=1, keepdims=True)
    return centres


def _filled_up(profiles: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Below ``k`` groups, start one more at the profile that fits worst, unless all fit exactly."""
    if len(centres) == k:
        return centres
    misfits = _assigned(profiles, centres, centres).filter(
        F.col("distance") > 10 / _FIXED_POINT
    )
    worst = misfits.orderBy(F.desc("distance"), "entity").limit(1).toArrow()
    return np.vstack([centres, as_matrix(worst["profile"])])


def _run_pass(
    profiles: DataFrame, proposals: list[np.ndarray], earlier: list[np.ndarray]
) -> list[_Grouping]:
    """Average the profiles around each set of centres, and count who left an ``earlier`` group."""
    tallies = profiles.mapInArrow(
        partial(_tally, steps=list(zip(proposals, earlier))),
        "cell bigint, value bigint",
    )
    # One row for each coordinate and counter of each group of each restart.
    cells = (
        tallies.groupBy("cell")
        .agg(F.expr("double(sum(value::decimal(28,0)))"))
        .collect()
    )
    totals = np.array([value for _, value in sorted(cells)]).reshape(
        -1, FUNCTION_CODES + 2
    )
    groupings = []
    for centres, own in zip(
        proposals, np.split(totals, np.cumsum(list(map(len, proposals))))
    ):
        own = own[own[:, -2] > 0]
        sums = own[:, :-2]
        sizes = own[:, -2]
        moved = own[:, -1]
        means = sums / sizes[:, None] / _FIXED_POINT
        groupings.append(_Grouping(centres, means, sizes, moved.sum() / sizes.sum()))
    return groupings


def _groups(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=0
    )


def _tally(
    batches: Iterable[pa.RecordBatch], steps: list[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, totals = as_matrix(batch["profile"]), []
        for centres, earlier in steps:
            groups = _groups(points, centres)
            counters = [np.ones(len(points)), groups != _groups(points, earlier)]
            entries = np.column_stack(
                [np.rint(points * _FIXED_POINT), *counters]
            ).astype(np.int64)
            totals += [entries[groups == no].sum(axis=0) for no in range(len(centres))]
        values = np.concatenate(totals)
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _assigned(profiles: DataFrame, centres: np.ndarray, means: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["profile"])
            groups = _groups(points, centres)
            distances = np.linalg.norm(points - means[groups], axis=1)
            grouped = batch.append_column("peer_group", pa.array(groups, pa.int32()))
            yield grouped.append_column("distance", pa.array(distances))

    schema = f"{profiles.schema.toDDL()}, peer_group int, distance double"
    return profiles.mapInArrow(assign, schema)
