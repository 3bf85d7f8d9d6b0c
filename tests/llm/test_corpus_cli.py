import pyarrow.dataset as ds
import pytest

from nextshelf.llm.cli import main
from tests.llm.support import documents, prose
from tests.support import make_dataframe

# The password and email address are fake test data.
SENSITIVE = f"{prose(3, 60)} password=not-real nobody@mail.example"
TEXTS = [prose(1, 60), prose(1, 60), prose(2, 60), SENSITIVE, None]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, [(i, text, "en", "web") for i, text in enumerate(TEXTS)]
        ),
        "labels": make_dataframe(
            spark, [(i, 1) for i in range(4)], "doc_id long, quality int"
        ),
        "benchmark": make_dataframe(
            spark, [(0, prose(2, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def run(corpus_dir, tmp_path, capsys):
    def run_and_read_output(command, file_format="parquet"):
        main([command, corpus_dir, str(tmp_path)])
        table = ds.dataset(
            capsys.readouterr().out.strip(), format=file_format
        ).to_table()
        return table.sort_by("doc_id").to_pydict()

    return run_and_read_output


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("quality", "doc_id", [0, 1, 2, 3]),
        ("near-duplicates", "doc_id", [0, 2, 3, 4]),
        ("decontaminate", "doc_id", [0, 1, 3, 4]),
        ("mix", "doc_id", [0, 1, 2, 3]),
        ("repeats", "n_removed", [0, 60, 0, 0, 0]),
        ("languages", "lang_pred", ["en", "en", "en", "en", "und"]),
    ],
)
def test_job_writes_expected_output(run, command, column, expected):
    assert run(command)[column] == expected


@pytest.mark.parametrize(
    "command, hidden", [("secrets", "not-real"), ("personal-data", "nobody@")]
)
def test_redaction_job_output_excludes_sensitive_values(run, command, hidden):
    output = run(command)
    assert output["text"][:3] == TEXTS[:3]
    assert hidden not in str(output)


def test_token_jobs_include_every_document(run):
    assert run("token-counts")["prefix_tokens"][4] == [0]
    assert run("token-ids", "orc")["ids"][4] == [2]
