"""CLI tests. The HTML pages and email address are synthetic."""

from itertools import count

import pytest

from tablewright.llm.cli import main
from tablewright.llm.tokens import tokenizer_file
from tests.helpers import rows, values
from tests.llm.samples import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes a DataFrame to Parquet, runs a CLI command on it and reads the output."""
    counter = count()

    def run_command(command, df, *options):
        input_path, output_path = (
            str(tmp_path / f"table{next(counter)}") for _ in range(2)
        )
        df.coalesce(1).write.parquet(input_path)
        main([command, input_path, output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_chained_commands_convert_html_to_packed_sequences(frame, run):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        f"{generate_text(2, 50)} jo@mail.example.org",
    ]
    pages = [
        (doc_id, f"<nav>Home</nav><article><p>{text}</article>")
        for doc_id, text in enumerate(texts)
    ]
    masked_df = run(
        "mask",
        run("duplicates", run("extract", frame("doc_id long, html string", pages))),
    )
    assert sorted(rows(masked_df, "doc_id", "text")) == [
        (0, texts[0]),
        (2, f"{generate_text(2, 50)} [EMAIL]"),
    ]
    sequences_df = run(
        "pack", masked_df, "--tokenizer", tokenizer_file("byte_bpe_50k.json")
    )
    assert [sorted(ids) for ids in values(sequences_df, "doc_ids")] == [[0, 2]]


@pytest.mark.parametrize(
    "command, added",
    [
        ("languages", "lang_pred"),
        ("lines", "n_dropped"),
        ("passages", "kept"),
        ("fingerprint", "fingerprint"),
    ],
)
def test_command_adds_output_column(frame, run, command, added):
    docs_df = frame(
        "doc_id long, text string, lang string", [(1, "some plain words", "en")]
    )
    [(doc_id, value)] = rows(run(command, docs_df), "doc_id", added)
    assert doc_id == 1 and value is not None


def test_search(frame, run, tmp_path):
    vectors_df = frame(
        "vec_id long, embedding array<long>", [(1, [1, 0]), (2, [3, 1]), (3, [0, 5])]
    )
    vectors_df.filter("vec_id = 2").write.parquet(str(tmp_path / "queries"))
    result = run(
        "search",
        vectors_df,
        "--queries",
        str(tmp_path / "queries"),
        "-k",
        "1",
        "--exclude-own",
    )
    assert rows(result) == [(2, 1, 3, 5)]


def test_fails_fast_when_output_path_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["fingerprint", str(tmp_path / "absent"), str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
