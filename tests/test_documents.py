"""Served documents read back the same in every layout, with nulls kept."""

from __future__ import annotations

import json
import os

from primeledger.sources.exports import read_records, read_text_map
from primeledger.sources.schemas import CAREER_PROFILE
from primeledger.sources.writers import write_json_records
from tests.support import scratch_dir

# made-up career records for the test
RECORDS = [
    {"player_id": "101", "player_name": "Ana Kovac", "prime_span_start": "1995-96", "prime_span_end": "1996-97",
     "prime_season_count": 2, "peak_z": 1.25, "winning_z": None, "era_score": 0.5, "longevity_z": None},
    {"player_id": "x02", "player_name": None, "prime_span_start": "1990-91", "prime_span_end": "1990-91",
     "prime_season_count": 1, "peak_z": 1.0, "winning_z": -0.25, "era_score": None, "longevity_z": 0.0},
]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CAREER_PROFILE.fieldNames()).collect())


def _want():
    return sorted(tuple(r[f] for f in CAREER_PROFILE.fieldNames()) for r in RECORDS)


def test_written_records_keep_nulls_and_read_back(spark):
    path = os.path.join(scratch_dir(), "careers")
    df = spark.createDataFrame([tuple(r.values()) for r in RECORDS], CAREER_PROFILE)
    write_json_records(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".json"))
    assert '"winning_z":null' in text and "NaN" not in text
    assert _rows(read_records(spark, path, CAREER_PROFILE)) == _want()


def test_array_documents_read_back(spark):
    base = scratch_dir()
    one_line = os.path.join(base, "one")
    pretty = os.path.join(base, "pretty")
    os.makedirs(one_line)
    os.makedirs(pretty)
    with open(os.path.join(one_line, "careers.json"), "w") as f:
        f.write(json.dumps(RECORDS) + "\n")
    with open(os.path.join(pretty, "careers.json"), "w") as f:
        f.write(json.dumps(RECORDS, indent=2) + "\n")
    assert _rows(read_records(spark, one_line, CAREER_PROFILE)) == _want()
    assert _rows(read_records(spark, pretty, CAREER_PROFILE)) == _want()
    assert read_records(spark, os.path.join(base, "missing"), CAREER_PROFILE).count() == 0


def test_description_document_layouts(spark):
    base = scratch_dir()
    as_object = os.path.join(base, "object")
    os.makedirs(as_object)
    with open(os.path.join(as_object, "descriptions.json"), "w") as f:
        json.dump({"101": "A long prime.", "x02": "Short but bright."}, f, indent=2)
    got = sorted(tuple(r) for r in read_text_map(spark, as_object).collect())
    assert got == [("101", "A long prime."), ("x02", "Short but bright.")]
    as_lines = os.path.join(base, "lines")
    write_json_records(spark.createDataFrame(got, "player_id string, text string"), as_lines)
    assert sorted(tuple(r) for r in read_text_map(spark, as_lines).collect()) == got


def test_nan_is_written_as_null(spark):
    path = os.path.join(scratch_dir(), "nan")
    row = dict(RECORDS[0], winning_z=float("nan"))
    write_json_records(spark.createDataFrame([tuple(row.values())], CAREER_PROFILE), path)
    back = read_records(spark, path, CAREER_PROFILE).first()
    assert back["winning_z"] is None and back["peak_z"] == 1.25


def test_descriptions_agree_with_tiers_and_display(spark):
    from primeledger.operators import text as X
    from primeledger.plans.pipeline import Run
    from tests.support import data_dir

    profiles = Run(spark, data_dir("odd")).profiles
    texts = {r["player_id"]: r["text"] for r in X.describe_profiles(profiles).collect()}
    tiers = {r["player_id"]: r for r in X.score_tiers(profiles).collect()}
    shown = {r["player_id"]: r for r in X.display_profiles(profiles).collect()}
    assert set(texts) == set(tiers) == set(shown)
    for pid, text in texts.items():
        words = text.replace("(", " ").replace(")", " ").replace("=", " ").split()
        assert "nan" not in words and "null" not in words and "nu" not in words, text
        t, d = tiers[pid], shown[pid]
        for score in ("peak", "winning", "era"):
            value = d[f"{score}_text"]
            assert f"{t[f'{score}_tier']} ({value if value != '—' else X.NOT_ENOUGH_DATA})" in text
        assert text.endswith(f"; {X.LONGEVITY_CLAUSES[t['longevity_band']]}.")


def test_latest_descriptions_and_search_rules(spark):
    from primeledger.operators import ranking as T
    from primeledger.operators import text as X

    # made-up store rows: repeats, a failure, blank text, and two texts at the same time
    store = spark.createDataFrame([
        ("a", "2026-01-01 00:00:00", "m", "\n\t old text \r\n", None),
        ("a", "2026-02-01 00:00:00", "m", None, "timeout"),
        ("a", "2026-03-01 00:00:00", "m", " \n\t ", None),
        ("b", "2026-01-05 00:00:00", "m", "zeta", None),
        ("b", "2026-01-05 00:00:00", "m", " alpha  beta ", None),
        ("b", "2026-01-05 00:00:00", "m", " alpha  beta ", None),
        ("c", "2026-01-01 00:00:00", "m", None, "failed"),
    ], "player_id string, generated_at string, model string, text string, error string").selectExpr(
        "player_id", "cast(generated_at as timestamp) as generated_at", "model", "text", "error")
    got = {r["player_id"]: r["text"] for r in X.latest_descriptions(store).collect()}
    assert got == {"a": "old text", "b": "alpha  beta"}

    profiles = spark.createDataFrame([("1", "Ana Kovač"), ("2", None), ("3", "ANAIS")], "player_id string, player_name string")
    assert sorted(r[0] for r in T.name_search(profiles, " ana ").select("player_id").collect()) == ["1", "3"]
    assert T.name_search(profiles, "").count() == 3
    assert T.name_search(profiles, "kovac").count() == 0


def test_prompts_fill_a_custom_template(spark):
    from primeledger.operators import text as X

    profiles = spark.createDataFrame([tuple(r.values()) for r in RECORDS], CAREER_PROFILE)
    template = "{name} | {span_start}-{span_end} | {season_count} | {peak_z} {winning_z} {era_score} {longevity_z}"
    got = {r["player_id"]: r["prompt"] for r in X.build_prompts(profiles, template).collect()}
    assert got["101"] == "Ana Kovac | 1995-96-1996-97 | 2 | 1.25 not measured 0.50 not measured"
    assert got["x02"] == "unknown name | 1990-91-1990-91 | 1 | 1.00 -0.25 not measured 0.00"


def test_csv_keeps_white_space_and_tells_empty_from_null(spark, tmp_path):
    from primeledger.sources.logs import read_seed
    from primeledger.sources.writers import write_csv

    df = spark.createDataFrame([("1", "a "), ("2", " b"), ("3", ""), ("4", None)], "id string, name string")
    write_csv(df, str(tmp_path / "names"))
    back = {r["id"]: r["name"] for r in read_seed(spark, str(tmp_path / "names"), df.schema).collect()}
    assert back == {"1": "a ", "2": " b", "3": "", "4": None}


def test_prompts_are_dealt_over_tasks_and_replies_limited(spark):
    from primeledger.operators import text as X

    prompts = spark.createDataFrame([(str(i), "word " * 9) for i in range(50)], "player_id string, prompt string")
    made = X.generate_texts(prompts.coalesce(1), lambda: lambda prompt, most: prompt[:most], reply_tokens=4,
                            prompts_per_task=10)
    assert made.rdd.getNumPartitions() == 6
    assert {r["text"] for r in made.collect()} == {"word"}
