"""Connected components: long chains in hard orders, hubs and small graphs."""

import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from jobsift.operators.components import connected_components, star_links


def chain(order):
    if order == "random":
        ids = list(range(300))
        random.Random(7).shuffle(ids)
        return ids
    return list(range(0, 300, 2)) + list(range(299, 0, -2))  # rises from both ends


@pytest.mark.parametrize("order", ["both ends", "random"])
def test_chain_is_one_component_in_few_rounds(spark, monkeypatch, order):
    rounds = []
    plain = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: rounds.append(1) or plain(df))
    ids = chain(order)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    rows = connected_components(links).collect()
    assert {r.component for r in rows} == {0} and len(rows) == 300
    assert len(rounds) < 15


def test_star_links_join_each_group(spark):
    members = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 200), ("b", 201)],
                                    "grp string, doc long")
    rows = connected_components(star_links(members, "grp", "doc")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(100)}, 200: 200, 201: 200}


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
