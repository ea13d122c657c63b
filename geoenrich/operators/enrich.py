"""Enrichment through caller-supplied functions run on the executors.

``enrich_in_batches`` hands requests to a batch client in chunks of at most
6,000 rows (the batch geocoder's working size). Chunks are numbered densely,
each chunk is shuffled whole to one task (a chunk is bounded, so no task
holds more than one chunk's rows at a time), and a failing chunk marks only
its own rows with status ``Error``.

``geocode_in_calls`` is the same for services that locate addresses: it
returns typed answers beside each request and stores them, so that a caller's
own geocoder can take the place of the street table.

``propose_corrections`` asks a correction model about each distinct failed
address once, in Arrow batches, and parses the replies on the JVM side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.replies import CORRECTION_KEYS, object_field, render_prompt, reply_object
from geoenrich.operators.prepare import CHUNK_ROWS, assign_chunks, dense_index
from geoenrich.session import new_work_dir, ship_package

BATCH_SCHEMA = "request_id bigint, chunk bigint, status string, detail string"


def upload_lines(chunk: pd.DataFrame) -> pd.DataFrame:
    """Batch client that renders a chunk as the geocoder's upload file: one
    ``id,street,city,state,zip`` CSV line per request. The service reads one
    record per line, so line breaks inside fields become spaces; the chunk
    is rendered by one vectorized CSV write, not row by row."""
    fields = ["request_id", "street", "city", "state", "zip"]
    flat = chunk[fields].copy()
    for f in fields[1:]:
        flat[f] = flat[f].fillna("").str.replace(r"\r\n|\r|\n", " ", regex=True)
    text = flat.to_csv(header=False, index=False, lineterminator="\n")
    return pd.DataFrame({"request_id": chunk["request_id"], "status": "Ready", "detail": text.split("\n")[:-1]})


def enrich_in_batches(requests: DataFrame, client: Callable[[pd.DataFrame], pd.DataFrame] = upload_lines,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Run ``client`` over chunks of at most ``chunk_rows`` requests.

    ``requests`` needs ``request_id`` (unique) plus the address fields. The
    client returns ``request_id, status, detail`` for its chunk; an exception
    gives every row of that chunk status ``Error`` and the message as detail.
    """
    ship_package(requests.sparkSession)
    spark = requests.sparkSession
    chunked = assign_chunks(requests, "request_id", chunk_rows)
    n_chunks = int(chunked.agg(F.max("chunk")).first()[0] or 0) + 1
    # Many chunks share a partition; sorted by chunk, a task holds one chunk
    # at a time however many it processes.
    parts = max(1, min(n_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    by_chunk = chunked.repartition(parts, "chunk").sortWithinPartitions("chunk")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, chunk in whole_chunks(batches):
            yield _call(client, number, chunk)

    return by_chunk.mapInPandas(run, BATCH_SCHEMA)


def whole_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Each chunk in one piece, from batches sorted by ``chunk``."""
    pending: dict[int, list[pd.DataFrame]] = {}
    for b in batches:
        for c, g in b.groupby("chunk"):
            pending.setdefault(int(c), []).append(g)
        done = [c for c in pending if c < int(b["chunk"].max())]
        for c in done:
            yield c, pd.concat(pending.pop(c))
    for c, gs in pending.items():
        yield c, pd.concat(gs)


def _call(client, chunk_no: int, chunk: pd.DataFrame) -> pd.DataFrame:
    try:
        res = client(chunk.drop(columns=["chunk"]))
        res = res[["request_id", "status", "detail"]].copy()
    except Exception as e:  # a failed chunk marks only its own rows
        res = pd.DataFrame({"request_id": chunk["request_id"], "status": "Error", "detail": repr(e)})
    res.insert(1, "chunk", chunk_no)
    return res


#: Most tasks that one pass through a service is dealt over; up to here each call is a task of its own.
MAX_CALL_TASKS = 10_000


def geocode_in_calls(requests: DataFrame, service: Callable[[pd.DataFrame], pd.DataFrame], answer: str,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``requests`` with a unique number ``call_row``, ``match_status`` and the
    columns of ``answer`` (a schema such as ``"lon double, lat double"``), as
    the batch geocoder ``service`` gives them.

    One call gets at most ``chunk_rows`` rows of ``call_row``, ``street``,
    ``city``, ``state`` and ``zip``, and returns ``call_row``, ``match_status``
    and the answer's columns. Requests that it leaves out are ``No_Match``. If
    it raises, or returns columns or rows that don't fit, the rows of this call
    alone get status ``Error`` and an empty answer.

    Answers are written to the shared folder as each task ends, and read from
    there: what follows never calls the service again, and a lost executor
    repeats only calls that hadn't ended. ``requests`` has plain columns, named
    other than those added.
    """
    spark = requests.sparkSession
    ship_package(spark)
    numbered = dense_index(requests, requests.columns, "call_row")
    numbered = numbered.withColumn("chunk", F.floor(F.col("call_row") / chunk_rows).cast("bigint"))
    n_chunks = -(-numbered.count() // chunk_rows)
    by_chunk = numbered.repartition(max(1, min(n_chunks, MAX_CALL_TASKS)), "chunk").sortWithinPartitions("chunk")
    answers = spark.createDataFrame([], f"match_status string, {answer}").columns
    sent = ["call_row", "street", "city", "state", "zip"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, chunk in whole_chunks(batches):
            chunk = chunk.drop(columns="chunk").reset_index(drop=True)
            try:
                got = service(chunk[sent].copy()).set_index("call_row", verify_integrity=True)[answers]
                got = got.reindex(chunk["call_row"]).reset_index(drop=True)
                got["match_status"] = got["match_status"].fillna("No_Match")
            except Exception:  # a failed call marks only its own rows
                got = pd.DataFrame({c: [None] * len(chunk) for c in answers}).assign(match_status="Error")
            yield pd.concat([chunk, got.astype(object).where(got.notna(), None)], axis=1)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("chunk").schema)
    found = by_chunk.mapInPandas(run, f"{schema}, match_status string, {answer}")
    path = new_work_dir(spark, "service-answers")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def street_splitter(prompt: str) -> str:
    """Offline correction model: reads the quoted address out of the prompt
    and answers with its comma-separated parts as the four-key object."""
    import json
    start, end = prompt.find('"') + 1, prompt.find('"\n', prompt.find('"') + 1)
    parts = [p.strip() for p in prompt[start:end].split(",")]
    parts += [""] * (4 - len(parts))
    return json.dumps(dict(zip(CORRECTION_KEYS, parts[:3] + [parts[-1] if len(parts) > 4 else parts[3]])))


def propose_corrections(failed: DataFrame, model: Callable[[str], str] = street_splitter,
                        address_col: str = "input_address") -> DataFrame:
    """One proposal per distinct failed address: the model's raw reply and the
    parsed street, city, state and ZIP (null when the call or the parse
    fails)."""
    ship_package(failed.sparkSession)
    distinct = failed.select(address_col).filter(F.col(address_col).isNotNull()).distinct()
    prompts = distinct.select(address_col, render_prompt(F.col(address_col)).alias("prompt"))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            replies = []
            for p in b["prompt"]:
                try:
                    replies.append(model(p))
                except Exception:  # any model failure gives no proposal
                    replies.append(None)
            yield pd.DataFrame({address_col: b[address_col], "reply_text": replies})

    raw = prompts.mapInPandas(ask, f"`{address_col}` string, reply_text string")
    obj = reply_object(F.col("reply_text"))
    return raw.select(address_col, "reply_text",
                      *[F.when(obj.isNotNull(), object_field(obj, k, F.lit(""))).alias(k) for k in CORRECTION_KEYS])
