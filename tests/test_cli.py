"""Test the CLI commands."""

import pytest

from postpulse import cli
from postpulse.archive import FeedArchive, PostArchive
from postpulse.plans import catalog
from tests.rows import (
    CITY_POINT,
    CITY_RING,
    to_json_payload,
    make_post,
    values,
    write_tables,
)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Run a CLI command with the test SparkSession and return its stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)

    def run_command(*args):
        cli.main(["--quiet", *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def test_list_prints_one_line_per_job(command):
    assert [line.split()[0] for line in command("list")] == list(catalog.get_jobs())


def test_run_writes_or_prints_result(spark, command, week_dir, tmp_path):
    command("run", "top_mentions", "--data", week_dir, "--output", tmp_path / "board")
    assert spark.read.parquet(str(tmp_path / "board")).count() == 10
    assert "is_marker" in command("run", "feed_decode", "--data", week_dir)[1]
    with pytest.raises(SystemExit, match="takes no workspace"):
        command("run", "feed_decode", "--data", week_dir, "--workspace", tmp_path)


def test_live_resumes_and_accumulates_counts(command, feed, tmp_path):
    workspace = tmp_path / "workspace"
    for n, text in enumerate(["lovely #sun @bo", "#sun #rain"]):
        (feed / f"{n}.txt").write_text(
            to_json_payload(make_post(n, text, ring=CITY_RING))
        )
        command(
            "live",
            "--once",
            "--starting",
            "latest",
            "--feed",
            feed,
            "--workspace",
            workspace,
        )
    assert command("boards", "--workspace", workspace) == [
        'trending {"Label":["#sun","#rain"],"Count":[2,1]}',
        'influencers {"Label":["@bo"],"Count":[1]}',
    ]


def test_live_scores_with_trained_model(spark, command, feed, tmp_path):
    write_tables(
        tmp_path, film_reviews=[(1, "zesty " * 8, "pos"), (2, "soggy " * 8, "neg")]
    )
    model_path = tmp_path / "model"
    workspace = tmp_path / "workspace"
    command(
        "train", "--reviews", tmp_path / "film_reviews.parquet", "--model", model_path
    )
    (feed / "0.txt").write_text(
        to_json_payload(make_post(1, "zesty", point=CITY_POINT))
    )
    command(
        "live",
        "--once",
        "--feed",
        feed,
        "--model",
        model_path,
        "--workspace",
        workspace,
    )
    markers_df = spark.read.parquet(str(workspace / "markers"))
    assert values(markers_df, "caption") == [("Very Positive, 0.8",)]


def test_backfill_and_merge_write_archives(command, feed, folder, tmp_path):
    (feed / "0.txt").write_text(to_json_payload(make_post(1, "kept")) + "\n\n")
    command(
        "backfill", "--feed", feed, "--archive", tmp_path / "lines", "--load", "first"
    )
    lines_df = FeedArchive(folder / "lines").lines()
    assert values(lines_df, "destination", "text") == [
        ("archive", "kept"),
        ("quarantine", None),
    ]

    posts_path = (
        f"{write_tables(tmp_path, posts=[make_post(1), make_post(1)])}/posts.parquet"
    )
    command(
        "merge",
        "--posts",
        posts_path,
        "--archive",
        tmp_path / "merged",
        "--load",
        "first",
    )
    assert values(PostArchive(folder / "merged").read(), "post_id", "deliveries") == [
        (1, 2)
    ]
