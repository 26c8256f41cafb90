import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: odd white space, spaced marks, control strings, a long text, repeats, NULL and empty."""
    words = "an old fox, the <s>/▁ [INST] 3.5 naïve\xa0日本 it's 😀\x1c end.".split(" ")
    rows = [" ".join(words[i % 7:i % 11 + 3] * (i % 5 + 1)) for i in range(60)]
    rows += ["  two  spaces \n\n and\tlines \r\n", "", None, " ", "x" * 5000, "a b c d " * 3000, "a b", "a b"]
    rows += ["one , two .NET", " ,", "costs .5 , or ×.. more, at best."]
    return dict(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with the columns of a corpus table, and one column more."""
    frame = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    return frame.selectExpr("doc_id", "text", "'en' as lang", "if(doc_id % 3 = 0, null, 'web') as source",
                            "length(text) as n_chars", "'extra' as score")


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
