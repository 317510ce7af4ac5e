"""Songs, batches and deliveries that come late or twice, and recommendations, on made-up rows."""

from __future__ import annotations

from cadence import runs, schemas
from cadence.operators.warehouse import open_warehouse
from cadence.plans import late_arrivals, merges, recommend
from cadence.session import prepare, run_dir


def rows_of(spark, schema, *rows):
    """Rows from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def play(file, line, ts, **more):
    return {"src_file": file, "src_line": line, "ts": ts, "page": "NextSong", "userId": "1", "level": "free", **more}


def song(song_id, line, artist_id="A1"):
    return {"src_file": "s", "src_line": line, "song_id": song_id, "artist_id": artist_id, "title": "T", "artist_name": "N", "duration": 2.5}


HEARD = {"song": "T", "artist": "N", "length": 2.5}


def test_late_song_fills_only_plays_without_one(spark):
    prepare(spark)
    wh = open_warehouse(spark, run_dir(spark, "late"))
    log = rows_of(spark, schemas.LOG_FEED, play("a", 1, 1, **HEARD), play("a", 2, 2, **{**HEARD, "song": "U"}), play("a", 3, 3))
    late_arrivals.store_plays(wh, log, rows_of(spark, schemas.SONG_FEED, song("S5", 2, "A2"), song("S5", 1)))
    late = rows_of(spark, schemas.SONG_FEED, song("S1", 3), {**song("S9", 4), "title": "U"}, {**song(None, 5), "title": "U"})
    for _ in range(2):  # a second arrival of the same songs changes nothing
        late_arrivals.rematch_songs(wh, late)
    found = [(r.src_line, r.song_id, r.artist_id, r.rematched) for r in wh.read("songplays").sort("src_line").collect()]
    assert found == [(1, "S5", "A1", False), (2, "S9", "A1", True), (3, None, None, False)]


def test_plays_that_no_song_fits_take_no_part_in_the_match(spark, monkeypatch):
    prepare(spark)
    compared, match = [], late_arrivals.match_lookup

    def counted(plays, songs):
        compared.append(sorted(r.src_line for r in plays.select("src_line").collect()))
        return match(plays, songs)

    monkeypatch.setattr(late_arrivals, "match_lookup", counted)
    wh = open_warehouse(spark, run_dir(spark, "apart"))
    others = [play("a", n, n, **{**HEARD, "song": f"U{n}"}) for n in range(3, 40)]
    log = rows_of(spark, schemas.LOG_FEED, play("a", 1, 1, **HEARD), play("a", 2, 2), *others)
    late_arrivals.store_plays(wh, log, rows_of(spark, schemas.SONG_FEED, song("S1", 1)))
    late_arrivals.rematch_songs(wh, rows_of(spark, schemas.SONG_FEED, {**song("S9", 4), "title": "U7"}))
    assert compared == [[1], [7]]
    found = {r.src_line: r.song_id for r in wh.read("songplays").collect()}
    assert found == {n: {1: "S1", 7: "S9"}.get(n) for n in range(1, 40)}


def test_event_counts_once_whatever_file_comes_first(spark):
    import datetime

    prepare(spark)
    at = lambda minute: datetime.datetime(2024, 3, 1, 0, minute)
    log = rows_of(
        spark, schemas.STAMPED_LOG,
        play("b", 1, 1, event_id=1, received_at=at(5), level="paid"),
        play("b", 2, 1, event_id=1, received_at=at(4), level="late"),
        play("a", 1, 1, event_id=1, received_at=at(3), level="first", **HEARD),
        play("b", 3, 2, event_id=2, received_at=at(2)),
        {**play("a", 2, 2, event_id=2, received_at=at(1)), "page": "Home"},
    )
    songs = rows_of(spark, schemas.SONG_FEED, song("S1", 1))
    for order in (["a", "b"], ["b", "a"], ["a", "a", "b", "b"]):
        wh = open_warehouse(spark, run_dir(spark, "once"))
        for file in order:
            late_arrivals.append_deliveries(wh, log.where(log.src_file == file), songs)
        assert [(r.event_id, r.level, r.song_id, r.deliveries) for r in late_arrivals.plays_once(wh).collect()] == [(1, "first", "S1", 3)]


def test_older_batch_leaves_newer_level(spark):
    import datetime

    prepare(spark)
    loaded = datetime.datetime(1970, 1, 1, 0, 0, 5)
    roster = rows_of(spark, schemas.USER_ROSTER, *({"user_id": i, "first_name": "R", "level": "free", "loaded_at": loaded} for i in (1, 2)))
    new, old = (
        rows_of(spark, schemas.LOG_FEED, *rows)
        for rows in (
            [play("n", 1, 9000, level="paid", firstName="X"), play("n", 2, 5000, userId="2", level="paid"), play("n", 3, 9000, userId="3", firstName="Y")],
            [play("o", 1, 6000, level="old"), play("o", 2, 100, userId="3", level="old", firstName="Z")],
        )
    )
    for batches in ((new, old), (old, new)):
        wh = open_warehouse(spark, run_dir(spark, "users"))
        wh.overwrite(merges.STORED_USERS, merges.roster_users(roster, dated=True))
        for batch in batches:
            merges.merge_user_batch(wh, batch)
        found = {r.user_id: (r.first_name, r.level, r.level_since.second) for r in wh.read("users").collect()}
        assert found == {1: ("R", "paid", 9), 2: ("R", "free", 5), 3: ("Z", "free", 9)}


def test_recommendations_are_the_most_heard_new_artists(spark):
    prepare(spark)
    heard = {1: "abc", 2: "ab", 3: "a", 4: "d"}
    log = rows_of(spark, schemas.LOG_FEED, *(play("f", i, i, userId=str(u), artist=a) for i, (u, a) in enumerate((u, a) for u, s in heard.items() for a in s + s[0])))
    lists = {u: "" for u in heard}
    for r in recommend.recommend_artists(log, 2).sort("user_id", "rank").collect():
        lists[r.user_id] += r.artist
        assert r.rank == len(lists[r.user_id])
    assert lists == {1: "d", 2: "cd", 3: "bc", 4: "ab"}
    assert recommend.recommend_artists(log.limit(0)).count() == 0


def test_recommendations_beat_random_lists_on_held_out_days(spark, sf001):
    log = runs.tables.read_feed(spark, sf001, "log_feed")
    row = recommend.recommendation_quality(log).first()
    assert row.users >= 100 and row.found >= 2 * row.found_at_random
