"""Batch narration through a caller-supplied completion function.

``complete(prompt, temperature=..., max_tokens=...)`` returns the reply text. Each
request gets ``narrative`` and ``error``: a call that runs past the timeout gives
``timeout``, one that raises gives ``request_failed`` and a reply that is not non-empty
text gives ``malformed_reply``; the job always goes on with the next request.

Calls have side effects and cost money, so:

* concurrency is bounded by hashing the requests into ``max_concurrency`` partitions,
  each handled by one task that calls the function one request at a time;
* every outcome is persisted under ``cache_dir`` (one small JSON file per request key,
  written atomically) before it is returned, so a retried or speculative task reads
  the stored reply instead of calling again. ``cache_dir`` must be shared by all
  executors; any file system that Arrow can open works.
"""

from __future__ import annotations

import json
import multiprocessing
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerwatch.operators import ship_by_value

ship_by_value(__name__)

TIMEOUT = "timeout"
REQUEST_FAILED = "request_failed"
MALFORMED_REPLY = "malformed_reply"

DEFAULT_TEMPERATURE = 0.2
DEFAULT_MAX_TOKENS = 1000
DEFAULT_TIMEOUT_S = 15.0


def _filesystem(cache_dir: str):
    from pyarrow import fs

    uri = cache_dir
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def call_once(complete: Callable, prompt: str, temperature: float, max_tokens: int,
              timeout_s: float) -> tuple[str | None, str | None]:
    """One guarded call: ``(narrative, None)`` on success, ``(None, error)`` otherwise."""
    # The call runs in a process of its own, which can be ended when its time is up.
    here, there = multiprocessing.get_context("fork").Pipe(duplex=False)

    def call():
        try:
            there.send((complete(prompt, temperature=temperature, max_tokens=max_tokens), None))
        except TimeoutError:
            there.send((None, TIMEOUT))
        except Exception:
            there.send((None, REQUEST_FAILED))

    process = multiprocessing.get_context("fork").Process(target=call, daemon=True)
    process.start()
    there.close()
    try:
        reply, error = here.recv() if here.poll(timeout_s) else (None, TIMEOUT)
    except EOFError:  # the process died
        reply, error = None, REQUEST_FAILED
    process.kill()
    process.join()
    here.close()
    if error:
        return None, error
    if not isinstance(reply, str) or not reply.strip():
        return None, MALFORMED_REPLY
    return reply, None


def narrate(prompts: DataFrame, complete: Callable, cache_dir: str, key_col: str = "request_id",
            prompt_col: str = "prompt", max_concurrency: int = 8, temperature: float = DEFAULT_TEMPERATURE,
            max_tokens: int = DEFAULT_MAX_TOKENS, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Add ``narrative`` and ``error`` columns to ``prompts`` (one call per row at most)."""
    out_schema = T.StructType(prompts.schema.fields + [
        T.StructField("narrative", T.StringType()), T.StructField("error", T.StringType())
    ])

    def run(batches):
        filesystem, root = _filesystem(cache_dir)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            narratives, errors = [], []
            for key, prompt in zip(pdf[key_col], pdf[prompt_col]):
                path = f"{root}/{key}.json"
                info = filesystem.get_file_info(path)
                if info.type.name == "File":
                    with filesystem.open_input_stream(path) as f:
                        stored = json.loads(f.read().decode("utf-8"))
                    narratives.append(stored["narrative"])
                    errors.append(stored["error"])
                    continue
                narrative, error = call_once(complete, prompt, temperature, max_tokens, timeout_s)
                tmp = f"{path}.tmp"
                with filesystem.open_output_stream(tmp) as f:
                    f.write(json.dumps({"narrative": narrative, "error": error}).encode("utf-8"))
                filesystem.move(tmp, path)
                narratives.append(narrative)
                errors.append(error)
            yield pdf.assign(narrative=narratives, error=errors)

    spread = prompts.repartition(max_concurrency, key_col)
    return spread.mapInPandas(run, out_schema)


def offline_completion(prompt: str, temperature: float = DEFAULT_TEMPERATURE,
                       max_tokens: int = DEFAULT_MAX_TOKENS) -> str:
    """A deterministic stand-in for a language model, for runs without one: it lists
    the requested headings, each followed by the facts stated in the prompt."""
    lines = [ln.strip() for ln in prompt.splitlines() if ln.strip()]
    facts = [ln for ln in lines if ":" in ln and not ln.endswith(":")]
    headings = [ln.split(". ", 1)[1] for ln in lines if ln[:1].isdigit() and ". " in ln]
    body = "; ".join(facts) if facts else "no figures given"
    return "\n".join(f"{h}: {body}" for h in headings) or body
