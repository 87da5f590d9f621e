"""Linking mistyped notification numbers, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from vigia.functions import codes
from vigia.operators.linkage import learn_weights, link_notifications

SCHEMA = "row_id long, DT_NOTIFIC string, " + ", ".join(
    f"{c} {'string' if c in codes.TEXT_COLUMNS else 'int'}" for c in codes.SOURCE_COLUMNS if c != "DT_NOTIFIC"
)


def _row(spark_row_id, number, chance, **changes):
    values = {c: int(chance.choice([1, 2, 9])) for c in codes.CODED_COLUMNS}
    values |= {"NU_NOTIFIC": number, "SEM_NOT": int(chance.integers(1, 53)), "SG_UF_NOT": str(chance.choice(codes.STATE_CODES))}
    values |= {"NU_IDADE_N": int(chance.integers(0, 100)), "DT_NOTIFIC": f"2023-01-{chance.integers(10, 28)}", **changes}
    return (spark_row_id, values["DT_NOTIFIC"], *[values[c] for c in codes.SOURCE_COLUMNS if c != "DT_NOTIFIC"])


@pytest.fixture(scope="module")
def tables(spark):
    chance = np.random.default_rng(1)
    known = [_row(i, str(7_000_000_000_000 + 1313 * i), chance) for i in range(400)]
    known += [_row(900 + i, "0000000000000", chance) for i in range(50)] + [_row(990, None, chance), _row(991, "", chance)]
    new = []
    for i in range(0, 400, 4):
        number = list(known[i][2])
        place = i % 12
        number[place], number[place + 1] = number[place + 1], number[place]
        new.append((5000 + i, known[i][1], "".join(number), *known[i][3:]))
    unknown = [_row(8000 + i, str(7_000_000_000_000 + 1313 * i + 2), chance) for i in range(50)]
    odd = [_row(9000, None, chance), _row(9001, "0000000000000", chance), _row(9002, "12", chance)]
    return spark.createDataFrame(new + unknown + odd, SCHEMA), spark.createDataFrame(known, SCHEMA)


def test_swapped_digits_anywhere_are_linked(tables):
    links = {r.new_id: r.known_id for r in link_notifications(*tables).collect()}
    assert links == {5000 + i: i for i in range(0, 400, 4)}


def test_rows_are_compared_once(tables):
    new, known = tables
    read = new.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert link_notifications(new, known.mapInPandas(counted, known.schema)).count() == 100
    assert read.value == known.count()


def test_nothing_to_link(tables):
    new, known = tables
    assert link_notifications(new.limit(0), known).count() == 0
    assert link_notifications(new, known.limit(0)).count() == 0


def test_weights_follow_how_well_a_column_tells():
    chance = np.random.default_rng(2)
    match = chance.random(20_000) < 0.3
    telling = np.where(match, chance.random(20_000) < 0.05, chance.random(20_000) < 0.95).astype(int)
    other = np.where(match, chance.random(20_000) < 0.1, chance.random(20_000) < 0.8).astype(int)
    third = np.where(match, chance.random(20_000) < 0.2, chance.random(20_000) < 0.9).astype(int)
    useless = (chance.random(20_000) < 0.5).astype(int)
    patterns, counts = np.unique(np.stack([telling, other, useless, third], axis=1), axis=0, return_counts=True)
    prior, weights = learn_weights(patterns, counts)
    assert abs(1 / (1 + np.exp(-prior)) - 0.3) < 0.03
    assert weights[0][0] > weights[1][0] > 1 and abs(weights[2][0]) < 0.2
