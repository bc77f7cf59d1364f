"""Films and reviews that arrive in any order end in the same scores; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

from reelscope.sources import staging
from reelscope.streaming import film_reviews
from reelscope.streaming.film_reviews import FilmReviews
from reelscope.streaming.reviews import run_until_drained, stream_reader

METADATA = staging.text_schema(("url", "title", "reldate"))
USERS = "url string, reviewer string, datep date, idvscore int"
CRITICS = "url string, reviewer string, reviewer_normalized string, date date, idvscore int"
FIRST = date(2020, 3, 1)


def expected(films, users, critics):
    found = {}
    for url, (title, released) in films.items():
        row = [title, released]
        for rows, at, inside in ((critics, 3, lambda d: -7 <= d <= 3), (users, 2, lambda d: 3 < d <= 28)):
            own = [r for r in rows if r[0] == url]
            scores = [r[-1] for r in own if r[-1] is not None and inside((r[at] - released).days)]
            row += [len(own), sum(scores) / len(scores) if scores else None, len(scores)]
        found[url] = tuple(row)
    return found


def test_arrival_order_does_not_matter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(film_reviews, "TURNS_PER_TABLE", 3)
    draw = random.Random(5)

    def day():
        return FIRST + timedelta(days=draw.randrange(-10, 40))

    urls, score = ["m/a", "m/b", "m/c", "m/none"], [None, *range(11)]
    users = [(draw.choice(urls), f"r{i}", day(), draw.choice(score)) for i in range(80)]
    critics = [(draw.choice(urls), f"C{i}", f"c{i}", day(), draw.choice(score)) for i in range(60)]
    metadata = [[("m/a", "A", "01/03/2020"), ("m/b", "B", "01/03/2020")], [("m/b", "B2", "11/03/2020"), ("m/c", "C", "05/03/2020")]]
    wanted = expected({"m/a": ("A", FIRST), "m/b": ("B2", date(2020, 3, 11)), "m/c": ("C", date(2020, 3, 5))}, users, critics)
    batches = {
        "films": [spark.createDataFrame(rows, METADATA) for rows in metadata],
        "user": [spark.createDataFrame(rows, USERS) for rows in (users[:30], users[30:])],
        "critic": [spark.createDataFrame(critics, CRITICS)]}
    for number, order in enumerate((["user", "critic", "films", "user", "films"], ["films", "user", "films", "critic", "user"])):
        kept, turns = FilmReviews(spark, f"{tmp_path}/{number}"), dict.fromkeys(batches, 0)
        for stream in order:
            batch = batches[stream][turns[stream]]
            for _ in range(2 if turns[stream] == 0 else 1):  # a batch that runs again changes nothing
                if stream == "films":
                    kept.add_films(batch, turns[stream])
                else:
                    kept.add_reviews(stream, batch, turns[stream])
            turns[stream] += 1
        found = kept.scores().collect()
        assert {r["url"]: tuple(r)[2:] for r in found} == wanted and len({r["movie_id"] for r in found}) == len(found) == 3
        assert kept.waiting().count() == sum(r[0] == "m/none" for r in users + critics)


def test_known_keys_are_not_stored_again(spark, tmp_path):
    kept = FilmReviews(spark, str(tmp_path))
    kept.add_films(spark.createDataFrame([("m/a", "A", "01/03/2020")], METADATA), 0)
    first, other = ("m/a", "r", FIRST + timedelta(days=5), 4), ("m/a", "s", FIRST + timedelta(days=5), 8)
    waits = ("m/b", "r", FIRST, 1)
    kept.add_reviews("user", spark.createDataFrame([first, waits], USERS), 0)
    kept.add_reviews("user", spark.createDataFrame([(*first[:3], 9), other, (*waits[:3], 2)], USERS), 1)
    kept.add_reviews("critic", spark.createDataFrame([("m/a", "R", "r", FIRST + timedelta(days=5), 7)], CRITICS), 0)
    assert [tuple(r)[4:] for r in kept.scores().collect()] == [(1, None, 0, 2, 6.0, 2)]
    assert [r["idvscore"] for r in kept.waiting().collect()] == [1]


def test_a_stream_stores_the_first_row_of_a_key(spark, tmp_path):
    kept, incoming = FilmReviews(spark, f"{tmp_path}/out"), f"{tmp_path}/in"
    kept.add_films(spark.createDataFrame([("m/a", "A", "01/03/2020")], METADATA), 0)
    schema = staging.text_schema(staging.USER_REVIEW_COLUMNS)
    for number, scores in enumerate((("4", "9"), ("1",))):
        rows = [("m/a", score, "r", "06/03/2020") for score in scores]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{incoming}/{number}")
        run_until_drained(kept.start_reviews(stream_reader(spark, f"{incoming}/*", schema), "user", f"{tmp_path}/checkpoint"))
    assert [tuple(r)[7:] for r in kept.scores().collect()] == [(1, 4.0, 1)]
    assert not (tmp_path / "checkpoint" / "state").exists()
