"""Corpus jobs against brute-force versions, on small odd tables. All texts,
identifiers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.llm import chat, decontamination, packing, repeated_spans
from retentia.llm.components import connected_components
from retentia.llm.decontamination import decontaminate, find_benchmark_text
from retentia.llm.html_text import Page, extract_main_text
from retentia.llm.near_duplicates import fingerprint, keep_one_of_each_group, near_duplicate_groups
from retentia.llm.personal_data import find_personal_data, mask_personal_data
from retentia.llm.quality_model import drop_poor_documents, learn_weights, quality_score
from retentia.llm.quality_rules import apply_rules, measure_quality
from retentia.llm.repeated_spans import remove_repeats
from retentia.llm.tables import fresh_folder
from retentia.llm.token_counts import count_tokens
from retentia.llm.tokens import WordEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, spans int, key string, n long, print string, items string"
WORDS = "the of and to a in river stone light winter garden music paper window travel morning".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = prose(99, 40)
    return {1: prose(1, 200), 2: prose(1, 200), 3: prose(1, 200) + " end", 4: None, 5: "", 6: " \t\n", 7: "one",
            8: f"{prose(8, 30)} {shared} {prose(9, 30)}", 9: f"é𝒳 {shared}", 10: "x" * 30_000, 11: prose(11, 20_000),
            12: "line\nline\nline\nother", 13: "ß İ <|endoftext|> Ω 한 'tis"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "k", 2, "p", None) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", 1, "k", 2, "p", None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(docs, texts, nothing):
    got = {r.doc_id: r for r in apply_rules(measure_quality(docs)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(hit))
        assert got[i].base_failed == (len(words) < 10 or len(hit) > 0.2 * len(words))
    assert got[12].n_dup_lines == 2
    assert measure_quality(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: fingerprint((t or "").encode()) for i, t in texts.items()}
    for i in texts:
        group, grown = {i}, True
        while grown:
            more = {j for j in texts if any((prints[j] ^ prints[k]).bit_count() <= 3 for k in group)}
            grown, group = more != group, more
        assert got[i].component_id == min(group)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {r.component_id for r in got.values() if r.doc_id}
    assert near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)],
                                  "a long, b long")
    got = {r.node: r.label for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


@pytest.mark.parametrize("part_bytes", [4_000_000, 70], ids=["one_part", "several_parts"])
def test_benchmark_text_equals_a_search_for_every_window(spark, docs, texts, nothing, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = {1: prose(99, 40), 2: "one", 3: "winter, GARDEN music", 4: "", 5: None}
    table = spark.createDataFrame([*items.items(), (1, items[1]), (None, "light stone")], "item_id long, text string")
    split = lambda t: re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(str(i), w[k:k + 10]) for i, t in items.items() if (w := split(t)) for k in range(max(1, len(w) - 9))]
    windows.append(("", ["light", "stone"]))
    for r in find_benchmark_text(docs, table, "found").where("doc_id is not null and doc_id != 11").collect():
        words, hit, named = split(texts[r.doc_id]), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    named.add(item)
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(words), len(hit), sorted(named - {""}))
    passage = table.where("item_id = 1")
    clean = decontaminate(docs, passage)
    left = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and 9 not in left
    assert prose(99, 40) not in left[8] and left[8].startswith(prose(8, 20)) and left[1] == texts[1]
    assert decontaminate(docs, passage.where("false")).count() == docs.count()
    assert decontaminate(nothing, passage).count() == 0


def test_benchmark_text_is_searched_once_per_document(spark, docs):
    clean = decontaminate(docs, spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string"))
    assert clean._jdf.queryExecution().executedPlan().toString().count("EvalPython [matches(") == 1


def test_personal_data_by_format_and_by_context(spark, docs, nothing):
    text = "é a.b@c.de, +1 (202) 555-0100; 10.0.0.256 10.0.0.1 4111 1111 1111 1111"
    rows = [(1, text), (2, None), (3, "1 " * 20_000)]
    # Six known phone numbers after the same words reveal a seventh in another format.
    rows += [(10 + k, f"please call me on +1 202 555 01{k}0 today") for k in range(12)]
    rows += [(30, "please call me on 0202-5550199 today")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(table).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].base] == [
        ("email", "a.b@c.de"), ("phone", "+1 (202) 555-0100"), ("ip", "10.0.0.1")] + [
        (s.kind, text[s.start:s.end]) for s in got[1].base if s.kind == "card"]
    assert [s.kind for s in got[30].spans] == ["phone"] and not got[30].base and not got[3].base
    masked = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    assert masked[1].startswith("é <EMAIL>, <PHONE>; 10.0.0.256 <IP>") and masked[2] is None
    assert masked[30] == "please call me on <PHONE> today"
    assert mask_personal_data(docs).columns == docs.columns and mask_personal_data(nothing).count() == 0


def test_context_reveals_grouped_numbers_and_short_addresses(spark):
    rows = [(k, f"you can call me on +1 202 555 01{k}0 or write to mail me at u{k}@example.org today") for k in range(10, 22)]
    hidden = {30: "(0202) 555 0199", 31: "0202 - 555 01 99", 32: "0202.555 0199"}
    rows += [(k, f"you can call me on {number} today") for k, number in hidden.items()]
    rows += [(40, "write to mail me at anna@intranet today"), (41, "seen 10.0.0.1 0202 555 0199 today")]
    got = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[k] for k in hidden} == {"you can call me on <PHONE> today"}
    assert got[40] == "write to mail me at <EMAIL> today" and got[41] == "seen <IP> 0202 555 0199 today"


def test_trusted_finds_reveal_secrets_and_further_contexts(spark):
    """Made-up numbers and keys: known numbers make "call me on" a pattern, its
    unknown numbers make "old line" one, and that reveals a number seen nowhere else."""
    numbers = [f"0202-55501{k}" for k in range(10, 16)]
    texts = [f"please call me on: +1 202 555 01{k}0 today" for k in range(10, 40)]
    texts += [f"please call me on {n} today" for n in numbers] + [f"my old line {n} is dead" for n in numbers]
    texts += [f'set token = "{sha256(str(k).encode()).hexdigest()[:40]}", then go' for k in range(8)]
    texts += [f"you may reach me at 10.0.0.{k} now" for k in range(9)]
    at = len(texts)
    texts += ["my old line 0202-5559999 is dead", 'or token = "0a1b2c3d4e5f"', "you may reach me at 2024-01-31 now",
              f"the file has checksum {sha256(b'x').hexdigest()}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    assert [got[at + k] for k in range(4)] == [
        "my old line <PHONE> is dead", 'or token = "<SECRET>"', texts[at + 2], texts[at + 3]]
    assert got[at - 10] == 'set token = "<SECRET>", then go'


def test_formats_equal_their_expressions(spark):
    """Base spans against the plain expressions, on made-up strings."""
    pick = random.Random(4)
    parts = ["a", "é", "@", ".", "-", "+", " ", "(", ")", "1", "22", "255", "4111 1111 1111 1111", "x.y@z-1.de",
             "+49 (30) 1234-5678", "10.0.0.1", "300.1.1.1", "4111111111111111", "\n", "%"]
    texts = {k: "".join(pick.choices(parts, k=pick.randrange(1, 25))) for k in range(400)}

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in find_personal_data(table).collect():
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, (expression, valid)) in enumerate(plain.items())
                      for m in re.finditer(expression, texts[r.doc_id]) if valid(m[0]))
        assert [(s.kind, s.start, s.end) for s in r.base] == [(kind, start, end) for start, _, kind, end in want]


def test_two_words_are_context_enough(spark):
    rows = [(k, f"Phone number: +1 202 555 01{k}0") for k in range(10, 18)]
    long = "w" * 70
    rows += [(k, f"{long} reach +1 202 555 02{k}0") for k in range(10, 18)]
    hidden = {30: "Phone number: 0202-5550199", 31: "room 12, phone number: 0202-5550198",
              32: f"a@b.de {long} reach 0202-5550197", 33: "number: 0202-5550196"}
    table = spark.createDataFrame([*rows, *hidden.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_personal_data(table).collect()}
    assert [got[k] for k in hidden] == ["Phone number: <PHONE>", "room 12, phone number: <PHONE>",
                                        f"<EMAIL> {long} reach <PHONE>", hidden[33]]


def test_repeats_equal_a_search_for_every_string(docs, texts, nothing):
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for k in (k for k, s in enumerate(strings) if s in seen):
            covered[k:k + 50] = True
        seen.update(strings)
        assert bytes(got[i].kept) == bytes(np.frombuffer(data, np.uint8)[~covered])
        assert got[i].n_removed == covered.sum()
    assert remove_repeats(nothing).count() == 0


def test_crowded_places_are_reduced_before_they_meet(spark):
    passage, line = prose(77, 60), "-=" * 900 + "-" * 3000
    texts = {i: f"{prose(i, 20)} {passage} {prose(1000 + i, 20)}{line if i % 3 else ''}{'=' * i}" for i in range(200)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4).cache()
    seen: set[bytes] = set()
    got = {r.doc_id: r for r in remove_repeats(table, crowded=100).collect()}
    for i, text in texts.items():
        data = text.encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for k in (k for k, s in enumerate(strings) if s in seen):
            covered[k:k + 50] = True
        seen.update(strings)
        assert bytes(got[i].kept) == bytes(np.frombuffer(data, np.uint8)[~covered])
        assert got[i].n_spans == (np.diff(covered.astype(int), prepend=0) == 1).sum()
    # About 400,000 places have the anchor of the ruled line.
    shared = repeated_spans._shared_anchors(table, 8, 100)
    busy = np.sort(np.array(shared.where("doc_id is null").first().anchors, np.int32).view(np.uint32))
    dealt = repeated_spans._dealt_texts(table.join(shared, "doc_id"), busy, 8)
    assert dealt.groupBy("bucket").agg(F.sum(F.size("doc")).alias("n")).agg(F.max("n")).first()[0] < 10_000


def test_packing_is_gapless_and_whole(docs, texts, nothing):
    encoder = WordEncoder(tokenizer_json())
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, text in texts.items():
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        copies = 2 if i == 7 else 1
        assert sum(r.length for r in rows if r.doc_id == i) == copies * (len(ids) + 1)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_tokens_are_counted_across_blocks(spark):
    folder = fresh_folder(spark, "tokens")
    files = [[5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 7, 0], [1, 2, 3], [0], [4] * 9 + [0, 9]]
    # Ids below 128 are written as text; the line end is part of the file and so of its last document.
    rows = spark.createDataFrame([("".join(map(chr, f)),) for f in files], "t string")
    rows.repartition(1).write.option("lineSep", "\x00").text(folder)
    joined = [t for r in rows.repartition(1).collect() for t in [*map(ord, r.t), 0]]
    lengths = [len(part) for part in bytes(joined).split(b"\0")[:-1]]
    for block in (1, 4, 100):
        got = count_tokens(spark, folder, 0, "u1", block).orderBy("document").collect()
        assert [r.n_tokens for r in got] == lengths and [r.document for r in got] == list(range(len(lengths)))


def test_chat_round_trip(spark):
    marks = r"</s>[INST] ok <|end|> <\|x [/INST] <\\|next|>"
    turns = {(1, 0, "user", marks), (1, 1, "user", ""), (1, 2, "assistant", marks), (1, None, "system", None),
             (2, 0, None, "a"), (None, 0, "user", "b")}
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, turns int")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in formatted.withColumn("back", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].back] == [("system", ""), ("user", marks), ("user", ""), ("assistant", marks)]
    assert [tuple(t) for t in got[2].back] == [("", "a")] and len(got) == 3
    assert got[1].formatted.count(chat.START) == 3 and "[INST]" not in got[1].formatted
    assert sum(s.trained for s in got[1].segments) == 1


def test_main_text_by_host(spark):
    page = ("<body><nav>menu</nav><div class='post 7'><h1>T&amp;C</h1><p>wo<b>rd</b> 1 < 2<p>{}</div>"
            "<div class='comments'><p>reader reader reader reader</div></body>")
    rows = [(k, "https://h.example/1", page.format("long text " * 9)) for k in range(5)]
    rows += [(8, "https://h.example/2", page.format("")), (9, None, page.format("x")), (10, "::", None), (11, "", "")]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[8] == "T&C word 1 < 2" and got[9] == "T&C word 1 < 2 x" and got[10] == got[11] == ""


def test_title_and_lead_beside_a_nested_body_stay(spark):
    page = ("<body class='single-post'><p>Site</p><article><nav>menu</nav><h1>Title {0}</h1><p>Lead</p>"
            "<div class='entry-content'><p>{1}</p></div><div class='share'>Share</div></article><p>Imprint</p></body>")
    rows = [(k, "https://h.example/1", page.format(k, "long text " * 30)) for k in range(3)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Title {k} Lead" + " long text" * 30 for k in range(3)}


def test_page_furniture_goes_and_article_text_stays():
    """Made-up pages with furniture whose names also hold an article word, and odd tags."""
    body = "<main class='content has-sidebar'><h1>Title</h1><p title=don't>It's <i data-x='a>b'>all</i> here</p>{}</main>"
    for name in ("post-comments", "main-menu", "article-footer", "ad-content", "entry share"):
        assert Page(body.format(f"<div class='{name}'>furniture " * 20 + "</div>" * 20)).text(None) == "Title It's all here"
    assert Page("<p>a <b unfinished <i>c</i> 1 < 2 <!DOCTYPE x></p>").text(None) == "a <b unfinished c 1 < 2"


@pytest.mark.parametrize("part", ["<a ", "<script ", "<div>", "<b></i>", "<p x=\"", "<!x ", "</p>x", "<td a='", "<!--", "&"])
def test_time_grows_with_the_length_of_a_page(part):
    def seconds(n):
        start = time.process_time()
        Page(part * n).text(None)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.05)


def test_main_text_of_odd_tables(spark, nothing):
    page = "<article class='x'><p>" + "long text " * 50_000 + "</p></article>"
    rows = [(1, "https://h.example/1", page, "a", "b"), (1, "https://h.example/1", page, "a", "b"), (None, None, "<p>x", "", "")]
    schema = "page_id long, url string, html string, host string, path string"
    got = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r.text) for r in got) == [1, 499_999, 499_999]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_quality_model_on_held_out_documents(spark, nothing):
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).replace(" ", "### "), int(k % 3 > 0)) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    train = table.where("doc_id < 200")
    scored = table.select("doc_id", "quality", quality_score(learn_weights(train, labels)).alias("p")).collect()
    assert all((r.p >= 0.5) == r.quality for r in scored if r.quality is not None)
    assert all(0 <= r.p <= 1 for r in scored)
    assert drop_poor_documents(nothing, labels).count() == 0
    assert drop_poor_documents(table, labels.where("false")).count() == 302
