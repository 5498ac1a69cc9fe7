import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import assert_matches_sql, get_sample_extract_path
from wardledger.definitions import SqlDefinitions
from wardledger.llm import jobs

# Synthetic URLs used only for testing.
HOSTS = "com Example.COM www.example.com awww.example.com xcom a.net a.net:80 ads.x.org roads.org casino.İ.org".split()
PATHS = [
    "",
    "/",
    "/en",
    "/en/a",
    "/EN/",
    "/es/poker",
    "?/fr/",
    "#/fr/",
    "/a.EXE",
    "/a.exe?b",
    "/login?to=http://c.com/",
]
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    *(f"https://{host}{path}" for host in HOSTS for path in PATHS),
]

PASSAGE = generate_text(1).encode("ascii", "ignore").decode()
TEXTS = [
    None,
    "",
    PASSAGE * 2,
    *(f"<{PASSAGE[:length]}>" for length in (49, 50, 51)),
    PASSAGE[:50] + PASSAGE[100:150] + "|" + PASSAGE[200:260],
    "é" * 40,
    "©" + "é" * 25 + "è",
    PASSAGE * 2,
]


def write_table_with_ids(path, id_column, value_column, values):
    ids = pa.array(range(len(values)), pa.int64())
    pq.write_table(
        pa.table({id_column: ids, value_column: pa.array(values, pa.string())}), path
    )


@pytest.fixture(params=["sample", "edges", "empty"])
def corpus(request, tmp_path):
    if request.param == "sample":
        return get_sample_extract_path("sf0.001")
    texts, urls = (TEXTS, URLS) if request.param == "edges" else ([], [])
    write_table_with_ids(tmp_path / "documents.parquet", "doc_id", "text", texts)
    write_table_with_ids(tmp_path / "pages.parquet", "page_id", "url", urls)
    return str(tmp_path)


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.url_verdicts])
def test_job_matches_sql_definition(spark, corpus, job):
    assert_matches_sql(
        job(spark, corpus), SqlDefinitions().statement(job.__name__), corpus
    )
