"""Archives read back whole, and conversations from every speaker's point of view."""

from __future__ import annotations

from tallyhall.llm import perspectives, web_archive


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>"), (5, "http://b", "<p>é</p>"), (2, None, None), (3, "u", ""),
            (None, "x", "<p>é</p>"), (4, "http://c\r\nd", "long " * 9000), (6, "v", "<b>\r\n\r\n</b>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    index = web_archive.write_archives(pages, folder)
    found = {r.page_id: r for r in web_archive.read_records(index, folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), web_archive.payload_digest(data))
        assert r.record_type == "revisit" or r.payload == (html or "")
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 5, 2: 3}
    some = web_archive.read_records(index.where("page_id = 6"), folder).collect()
    assert [r.payload for r in some] == ["<b>\r\n\r\n</b>"]
    assert web_archive.write_archives(pages.limit(0), folder).count() == 0


def test_large_page_ids_stay_exact_beside_nulls(spark, tmp_path):
    large = 1 << 60
    rows = [(large + 1, "u", "same"), (large + 2, "u", "same"), (None, "u", "same"), (large + 3, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    index = web_archive.write_archives(pages, str(tmp_path))
    found = {(r.page_id, r.refers_to, r.payload) for r in web_archive.read_records(index, str(tmp_path)).collect()}
    assert found == {(large + 1, large + 2, None), (large + 2, None, "same"), (None, None, "same"), (large + 3, None, "other")}


def test_every_speaker_becomes_the_assistant_once(spark):
    # Made-up turns, with a repeated one, one without text and one without a speaker.
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None),
            (1, 3, None, "who?"), (1, 3, "ann", "me"), (2, 0, "system", "alone"), (None, 0, "ann", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = perspectives.speaker_perspectives(turns).orderBy("perspective", "turn", "copy").collect()
    assert {r.perspective for r in got} == {"ann", "bob", "unknown"} and len(got) == 3 * 5
    for speaker in ("ann", "bob", "unknown"):
        own = [r for r in got if r.perspective == speaker]
        place = 0
        for r in own:
            assert r.start == place and r.trained == (r.role == "assistant")
            assert (r.name is None) == (r.role != "user") and r.name != speaker
            place += len(r.rendered)
    assert perspectives.speaker_perspectives(turns.limit(0)).count() == 0
