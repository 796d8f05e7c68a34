"""Co-star distances by plain search, and erasure against a fresh load of what is left."""

from __future__ import annotations

from dimweave.plans import activity as A, activity_load as L, actors, costars, user_erasure as E
from dimweave.sources.schemas import ACTOR_FILMS, WEB_EVENTS


def distances(credits: set[tuple], start: str) -> dict:
    casts: dict = {}
    for actor, film in credits:
        casts.setdefault(film, set()).add(actor)
    found, last = {start: 0}, {start}
    while last:
        last = {a for cast in casts.values() if cast & last for a in cast} - found.keys()
        found |= dict.fromkeys(last, max(found.values()) + 1)
    return found


def test_distances_equal_a_plain_search(spark, sf0001):
    films = actors._films(spark, sf0001).where("actorid IS NOT NULL")
    credits = {tuple(r) for r in films.select("actorid", "filmid").collect()}
    got = {r["actor_id"]: r["distance"] for r in costars.actor_costar_distance_job(spark, sf0001).collect()}
    found = distances(credits, costars.most_credited(films))
    assert got == {a: found.get(a) for a, _ in credits}


def test_chain_of_costars_and_no_credits(spark, scratch_dir):
    rows = [("n", actor, "f", 2000, 1, None, film) for actor, film in
            [("a", "1"), ("b", "1"), ("b", "2"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "3"), ("x", "9"), (None, "1"), (None, "9")]]
    films = spark.createDataFrame(rows, ACTOR_FILMS)
    got = costars.costar_distances(films, "a", f"{scratch_dir}/a")
    assert dict(map(tuple, got.collect())) == {"a": 0, "b": 1, "c": 2, "d": 3, "x": None}
    assert costars.costar_distances(films.limit(0), None, f"{scratch_dir}/b").count() == 0


def test_erasure_equals_a_load_of_the_other_events(spark, scratch_dir):
    # Made-up events for the test.
    rows = [(1, 7, None, "h", "/", "2023-01-01 10:00:00"), (2, 7, None, "h", "/", "2023-01-01 10:00:00"),
            (1, 8, None, "only", "/", "2023-01-02 10:00:00"), (None, 7, None, "h", "/", "2023-01-03 10:00:00"),
            (1, 7, None, "h", "/", "unreadable"), (1, 7, None, "h", "/", "2023-02-03 10:00:00")]
    spark.createDataFrame(rows, WEB_EVENTS).write.parquet(f"{scratch_dir}/web_events.parquet")
    report = {r[0]: tuple(r)[1:] for r in E.user_erasure_job(spark, scratch_dir, target=f"{scratch_dir}/t").collect()}
    assert report == {"web_events": (6, 2, 0), "host_daily_metrics": (4, 2, 1), "user_devices_cumulated": (3, 1, 0),
                      "hosts_cumulated": (2, 1, 1), "host_activity_reduced": (3, 1, 1), "rejected_events": (1, 0, 0)}
    folder = E.current_root(spark, f"{scratch_dir}/t")
    left = spark.createDataFrame([rows[1], rows[3]], WEB_EVENTS)
    fresh, kept = L.load_web_activity(left, f"{scratch_dir}/fresh"), L.PieceStore(spark, folder)
    for table in L.activity_tables():
        new, old = (L.activity_table(s, table) for s in (fresh, kept))
        assert new.exceptAll(old).count() == 0 == old.exceptAll(new).count()
    again = E.erase_users(A._events(spark, scratch_dir), [1], f"{scratch_dir}/t")
    assert E.current_root(spark, f"{scratch_dir}/t") == folder and len(again.log()) == len(kept.log())


def test_tables_are_compared_by_key(spark):
    old = spark.createDataFrame([("a", [1], 5), ("b", [2], 5), ("c", None, 5), ("d", None, 5)], "k string, v array<int>, updated_at int")
    new = spark.createDataFrame([("a", [1], 6), ("b", [3], 5), ("c", None, 5), ("e", [1], 5), ("f", [1], 5)], old.schema)
    assert tuple(E.compared_rows(old, new, ["k"]).first()) == (4, 5, 1)
