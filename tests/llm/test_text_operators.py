"""Text operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
import time
import zlib

import numpy as np
import pytest

from transit_lakehouse.llm import (bpe_reuse, html_text, language, minhash, packing, sharding, surrogates, warc)
from transit_lakehouse.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, shard string, score string"
ENGLISH = "the river was wide and the people of town went there with their children when morning came".split()
GERMAN = "der Fluss war breit und die Leute aus der Stadt gingen mit ihren Kindern dorthin als es Morgen wurde".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, an empty and a null text, repeated rows and clashing columns."""
    draw, rows = random.Random(3), []
    for k in range(60):
        words, lang = (ENGLISH, "en") if k % 3 else (GERMAN, "de")
        text = " ".join(draw.choice(words) + str(draw.randrange(30)) * (k % 5 == 0) for _ in range(40 + k))
        rows.append((k, text, f"s{k % 4}" if k % 7 else None, lang, "x", "y"))
        if k % 6 == 0:
            rows.append((100 + k, text, "s0", lang, "x", "y"))
            rows.append((200 + k, text + " one more", "s0", None, "x", "y"))
    rows += [(300, None, None, None, None, None), (301, "", "s1", "en", "x", "y"), (302, " \n ", "s1", None, "x", "y"),
             (303, "two  spaces \n\n and <|endoftext|> é́ the end ", "s1", None, "x", "y"), (304, "... 123", "s1", None, "x", "y"),
             (305, "the river " * 3000, "s2", "en", "x", "y"), (1, rows[3][1], "s1", "en", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_near_duplicates_equal_all_pairs(docs):
    got = minhash.near_duplicates(docs, words=3).toPandas()
    sets = {}
    for row in docs.collect():
        words = (row["text"] or "").lower().split()
        sets[row["doc_id"]] = {tuple(words[k: k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
    assert dict(zip(got["doc_id"], got["component_id"])) == group
    assert dict(zip(got["doc_id"], got["n_shingles"])) == {k: len(x) for k, x in sets.items()}
    assert len(got) == docs.count() and (got["kept"] == (got["doc_id"] == got["component_id"])).all()


def test_near_duplicates_without_ids(spark):
    import corpus_pipeline

    text = " ".join(f"word{k}" for k in range(100))
    other = " ".join(f"other{k}" for k in range(100))
    rows = [(None, text), (None, text + " more"), (None, other), (None, other + " more"), (7, other + " and more"), (None, "alone")]
    df = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = minhash.near_duplicates(df).collect()
    assert sorted((r["component_id"] or 0, str(r["kept"])) for r in got) == [(0, "None")] * 3 + [(7, "None")] * 2 + [(7, "True")]
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.one_of_each_group(spark, df, "").collect()]
    assert len(left) == 3 and (7, other + " and more") in left and (None, "alone") in left


def test_shards_are_equal_and_hold_the_mixture(docs):
    got = sharding.interleaved_shards(docs, 5).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    by_source = got.groupby([got["source"].fillna("none"), "shard"]).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1)).max() <= 2
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert all(zlib.crc32(texts[d]) == c and len(texts[d]) + 8 == s for d, c, s in zip(got["doc_id"], got["text_crc32"], got["size"]))


def test_small_sources_spread_over_all_shards(spark):
    rows = spark.range(4800).selectExpr("id AS doc_id", "'x' AS text", "IF(id % 2 = 0, 'large', concat('small', id)) AS source")
    got = sharding.interleaved_shards(rows, 24).where("source = 'large'").groupBy("shard").count().toPandas()["count"]
    assert len(got) == 24 and got.min() > 75 and got.max() < 125


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 256).toPandas()
    ends = got["offset"] + got["length"]
    got = got.assign(end=ends).sort_values(["sequence_id", "offset"])
    assert ends.max() <= 256 and (got["offset"] == got.groupby("sequence_id")["end"].shift(fill_value=0)).all()
    room = []  # first fit, longest first, for comparison
    for length in sorted(got["length"], reverse=True):
        at = next((k for k, free in enumerate(room) if free >= length), None)
        if at is None:
            room.append(256 - length)
        else:
            room[at] -= length
    assert got["sequence_id"].nunique() <= len(room)
    for row in docs.where("doc_id <> 1").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = got[got["doc_id"] == row["doc_id"]].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 256).all()
        assert [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])] == pieces["ids_crc32"].tolist()


def test_packing_plan_uses_up_all_lengths():
    draw = np.random.default_rng(5)
    for capacity in (1, 7, 64):
        counts = {int(n): int(draw.integers(1, 50)) for n in np.unique(draw.integers(1, capacity + 1, capacity // 2 + 1))}
        used = dict.fromkeys(counts, 0)
        for lengths, times in packing.packing_plan(counts, capacity):
            assert sum(lengths) <= capacity
            for length in lengths:
                used[length] += times
        assert used == counts


def test_chunked_encoding_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe_reuse.encode_documents(docs, path).collect()}
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(got[row["doc_id"]]["token_ids"], dtype="<u4").tolist() == ids
        assert got[row["doc_id"]]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert b"".join(bpe_reuse.content_chunks("the river " * 500, 2)) == b"the river " * 500


def test_chunked_encoding_of_odd_texts():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = bpe_reuse.ChunkEncoder(path), Tokenizer.from_file(path)
    # Made up: accents after capitals, special tokens, control characters, clitics, runs of white space and marks.
    odd = ["J\u030c, T\u0308. Hello", "\xc1 b\n\nC", "<|ENDOFTEXT|> <|endoftext|> X", "\x1c a\x1fB \x85 C", "It'S,\tI'LL. 'S ' S",
           "\u0130 \u03a3\u0391\u03a3", "\n", "a\0 b\0", "a,. b., c, . D.", "A 1,2. B\r\n3, ", "Word, next. " * 3000]
    for text in odd:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunked_encoding_starts_no_threads():
    """In a process of its own, because the tokenizers library decides about threads once for a whole process."""
    code = """if True:
        import os, sys
        from transit_lakehouse.llm.bpe_reuse import ChunkEncoder
        encoder = ChunkEncoder(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        encoder.encode(" ".join(f"river{k}" for k in range(5000)))
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code, tokenizer_file("word_bpe_49k.json")], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip() == "0", done.stderr


def test_languages_of_held_out_documents(docs):
    model = language.learn_languages(docs.where("doc_id % 2 = 0"))
    got = language.identify_languages(docs, model).toPandas()
    assert got.columns.tolist() == ["doc_id", "text", "source", "lang", "shard", "lang_pred", "score"]
    held_out = got[(got["doc_id"] % 2 == 1) & got["lang"].notna()]
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.95
    assert set(got[got["doc_id"].isin([300, 301, 302, 304])]["lang_pred"]) == {"und"} and got["score"].between(0, 1).all()


def test_languages_of_single_letters(spark):
    """The labelled texts are made up for the test."""
    rows = [(k, "a river and a town with a bridge" if k % 2 else "der Fluss y la ciudad y el puente", "en" if k % 2 else "xx") for k in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["A.", "y", " - a - ", "ж", "1.", "", None]
    got = language.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    found = {r["text"]: (r["lang_pred"], r["score"] > 0.5) for r in got}
    assert found["A."] == found[" - a - "] == ("en", True) and found["y"] == ("xx", True) and found["ж"][0] != "und"
    assert [found[t] for t in ("1.", "", None)] == [("und", False)] * 3
    assert [language.text_ngrams(["a", "b c", "?", "de"], n)[1].tolist()[2] for n in (3, 4, 6)] == [0, 0, 0]
    assert all((language.text_ngrams(["a", "b c", "de"], n)[1] > 0).all() for n in (2, 3, 4, 6))


def test_surrogates_keep_form_and_tell_values_apart(spark):
    """All persons and numbers here are made up."""
    text = "Mr. John Smith (john.smith@mail.test, +1 (555) 010-9999, 4111 1111 1111 1111) of 10.1.2.3. Smith paid 12.50 in 2024."
    rows = [(1, text, [1]), (2, None, None), (3, "The year 2024 had 366 days.", None), (4, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, entities array<int>")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(df, "key").collect()}
    new = got[1]["text"]
    assert not any(x in new for x in ("John", "Smith", "555", "4111", "10.1.2.3")) and new.endswith(" paid 12.50 in 2024.")
    parts = {e["kind"]: new[e["start"]: e["start"] + e["length"]] for e in got[1]["entities"]}
    assert new.count(parts["family"]) == 2 and parts["given"] in surrogates.GIVEN_NAMES["latin", "m"].split()
    assert surrogates._check_digit(parts["account"][:-1]) == int(parts["account"][-1])
    assert [got[k]["text"] for k in (2, 3, 4)] == [None, rows[2][1], ""] and got[3]["entities"] == []
    made = surrogates.Surrogates("key")
    numbers = [f"{k:03d}" for k in range(1000)]
    replaced = [made.spelled("n", k) for k in numbers]
    assert sorted(replaced) == numbers and all(a != b for a, b in zip(numbers, replaced))


def test_names_of_several_forms_are_replaced():
    """All texts are made up for the test."""
    made = surrogates.Surrogates("key")
    for name in ("Kevin Brown", "Paul Thomas", "Dr. Thomas", "John F. Kennedy", "J. F. Kennedy", "Maria Anna Schmidt-Jones",
                 "Jean-Paul O'Brien", "Ludwig van Beethoven", "John Fitzgerald Kennedy", "Gabriel García Márquez"):
        new, _ = made.replace(f"We met {name}. The end.")
        parts = [w for w in name.replace("-", " ").split() if w[0].isupper() and "." not in w]
        assert new.startswith("We met ") and new.endswith(". The end.") and not any(w in new for w in parts), name
    plain = "We met Paul. The end of Vitamin C. The day came."
    assert made.replace(plain) == (plain, [])
    names = [name for names in surrogates.GIVEN_NAMES.values() for name in names.split()]
    assert len(names) == len(set(names))


def test_spellings_of_a_value_share_a_surrogate():
    """All values are made up for the test."""
    made = surrogates.Surrogates("key")
    for spellings in (["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["John@Mail.test", "john@mail.test"],
                      ["+1 (555) 010-9999", "+1 555 010 9999", "(555) 010-9999", "555.010.9999"],
                      ["+49 30 1234567", "+49 30 123 4567"], ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"]):
        new = [made.replace(text) for text in spellings]
        assert all(len(found) == 1 and text != old for (text, found), old in zip(new, spellings))
        assert len({"".join(c for c in text if c.isalnum()).lower().removeprefix("1" * (text[:2] == "+1")) for text, _ in new}) == 1
        assert all([c.isupper() for c in a] == [c.isupper() for c in b] for (a, _), b in zip(new, spellings) if "@" in b)


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body class='has-sidebar'><header>Site</header>"
            "<nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>{0}<h1>Head &amp;amp;  line</h1><p><b>First\n  part.<br><p>Second"
            " &eacute; part with <a href='x'>a link</a> and some more words in it.</p><aside>Side</aside>"
            "<div class='comments'><p>Reader says</p></div>{1}<form>Send</form><footer>End</footer></body>")
    want = "Head &amp; line\nFirst part.\nSecond é part with a link and some more words in it."
    rows = [(1, page.format("<article>", "</article>"), "x"), (2, page.format("<div>", "</div>"), "x"), (3, None, "x"), (4, "", "x"), (5, "<p>Only", "x")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), keep=["page_id"]).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: want, 2: want, 3: "", 4: "", 5: "Only"}
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_main_text_in_marked_wrappers():
    story = "<h1>Head</h1>" + "<p>A part of the story with quite a few words in it, and then some more.</p>" * 4
    want = "\n".join(["Head", *["A part of the story with quite a few words in it, and then some more."] * 4])
    menu, side = "<nav><a href='/'>Home</a></nav>", "<div class='sidebar'>Side</div>"
    comments = "<div id='comments'>" + "<div class='comment'><p>A reader says a word or two about it.</p></div>" * 20 + "</div>"
    for body in (f"<article>{story}</article>", f"<div>{story}</div>"):
        assert html_text.main_text(f"<body><div class='site has-sidebar'>{menu}{body}{side}</div><footer>End</footer>") == want
        assert html_text.main_text(f"<body><form id='aspnetForm'><input type='hidden'>{menu}{body}{side}</form>") == want
        assert html_text.main_text(f"<body>{menu}{body}{comments}<form class='search'>Find</form>") == want


def test_main_text_held_directly_by_elements_on_the_path():
    lines = ["The river was wide and the <i>people</i> of the town went there with their children."] * 14
    quote = ["And when morning came they all went home again, one after the other, as they had come. " * 3] * 3
    page = f"<body><nav><a href='/'>Home</a></nav><div>{'<br>'.join(lines)}<blockquote>{''.join(f'<p>{q}</p>' for q in quote)}</blockquote></div>"
    want = [" ".join(lines).replace("<i>", "").replace("</i>", ""), *(q.strip() for q in quote)]
    assert html_text.main_text(page) == "\n".join(want)
    assert html_text.main_text(page.replace("</div>", "</div>Top")) == "\n".join(want)


@pytest.mark.parametrize("number", ["020 7946 0958", "07700 900123", "01 23 45 67 89", "030/12345678"])
def test_national_phone_numbers_get_surrogates_of_their_form(number):
    """The numbers are made up."""
    new, spans = surrogates.Surrogates("key").replace(f"Call {number} today.")
    assert [kind for kind, _, _ in spans] == ["phone"] and number not in new
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {number} today.") and new[5] == "0"


@pytest.mark.parametrize("text", ["We met at Victoria Station and left by Charlotte Street.", "Saint Paul Minnesota is cold.",
                                  "San Jose California is warm.", "On 01-02-2024 the code was 0123 456."])
def test_places_and_dates_are_no_personal_data(text):
    assert surrogates.find_entities(text) == []


def test_archives_hold_equal_payloads_once(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(7, "u7", long), (3, None, long), (5, "a\r\nb", "short"), (6, "u6", "short"), (8, "u8", None), (9, "u9", long + "!")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives"))
    assert sorted(len(r["payload"]) for r in records.collect()) == sorted([0, len(long.encode()), 5, 5, 0, len(long.encode()) + 1])
    got = {int(r["record_id"]): r for r in warc.resolve_revisits(records).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        3: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("revisit", "3"), 8: ("response", None), 9: ("response", None)}
    assert got[7]["payload_bytes"] == len(long.encode()) and got[7]["payload_digest"] == got[3]["payload_digest"]


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    assert minhash.near_duplicates(none).count() == 0
    assert sharding.interleaved_shards(none, 3).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert bpe_reuse.encode_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == 0


STORY = "<p>" + "The line reopened after a week of works, and trains ran on time. " * 4 + "</p>"


@pytest.mark.parametrize("n", [5, 20])
def test_comments_marked_as_articles_are_left_out(n):
    comments = "".join(f"<article><p>Reader {k} wrote a long answer about the works near the station.</p></article>" for k in range(n))
    text = html_text.main_text(f"<body><div class='story'>{STORY * 3}</div><section class='comments'>{comments}</section></body>")
    assert "reopened" in text and "Reader" not in text


def test_teasers_in_main_are_left_out():
    teasers = "".join(f"<article><a href='/{k}'>Another story {k}</a><p>Its first sentence is shown here.</p></article>" for k in range(12))
    for story in (f"<article>{STORY * 3}</article>", f"<div>{STORY * 3}</div>"):
        text = html_text.main_text(f"<body><main>{story}{teasers}</main></body>")
        assert "reopened" in text and "Another" not in text


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    assert html_text.main_text("<div class='x'>" * 20_000 + "end") == "end"
    assert time.process_time() - start < 2


def test_columns_with_inner_names_do_not_leak_originals(spark):
    docs = spark.createDataFrame([("write to jane@example.org", "kept", "kept")], "text string, _text string, _html string")
    row = surrogates.replace_personal_data(docs, "made-up key for the test").first()
    assert "jane@example.org" not in row.text and (row._text, row._html) == ("kept", "kept")
    assert html_text.extract_main_text(docs, "text").first()._html == "kept"


def test_archived_words_keep_their_ids():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return [[ord(c) for c in w] for w in words]

    memo, texts = bpe_reuse.ArchivedMemo(encode, limit=10, archived=1000), [" ".join(f"w{k % 90}x{j}" for j in range(4)) for k in range(300)]
    assert [list(memo.ids(t)) for t in texts] == [[ord(c) for c in t] for t in texts]
    assert len(encoded) < 1.2 * len({w for t in texts for w in t.replace(" ", "\0 ").split("\0")})
    assert len(memo.ids("")) == 0
