"""HTTP GET over a table of URLs, one client session per Python worker.

The transport is pluggable: anything with ``get(url, params) -> (status, body, error)``.
Each partition opens one session, requests its URLs with a timeout and a bounded
number of retries on transport errors and 429/5xx answers, and yields one row per
input row with the status code, the body text and an error message. Requests are
spread over a fixed number of partitions, which caps concurrency against the
remote service. A retried Spark task requests its URLs again, so callers should store
the responses once and read them from storage afterwards.
"""

from __future__ import annotations

import time
from typing import Iterator, Protocol

from pyspark.sql import DataFrame

class Transport(Protocol):
    def get(self, url: str, params: dict | None = None) -> tuple[int | None, str | None, str | None]:
        ...


class UrllibTransport:
    """A transport over the standard library's ``urllib``, reusing one opener."""

    def __init__(self, timeout: float = 10.0, retries: int = 2, backoff: float = 0.5,
                 user_agent: str = "kitemart-fetch/0.1"):
        self.timeout, self.retries, self.backoff = timeout, retries, backoff
        self.user_agent = user_agent
        self._opener = None

    def _open(self):
        import urllib.request
        if self._opener is None:
            self._opener = urllib.request.build_opener()
            self._opener.addheaders = [("User-Agent", self.user_agent)]
        return self._opener

    def get(self, url, params=None):
        import urllib.error
        import urllib.parse
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        last_error = None
        for attempt in range(self.retries + 1):
            try:
                with self._open().open(full, timeout=self.timeout) as resp:
                    charset = resp.headers.get_content_charset() or "utf-8"
                    return resp.status, resp.read().decode(charset, "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace") if e.fp else None
                if e.code == 429 or e.code >= 500:
                    last_error = (e.code, body, f"HTTP {e.code}")
                else:
                    return e.code, body, f"HTTP {e.code}"
            except Exception as e:  # network failures become a status, not a crash
                last_error = (None, None, f"{type(e).__name__}: {e}")
            if attempt < self.retries:
                time.sleep(self.backoff * (2 ** attempt))
        return last_error


def http_fetch(df: DataFrame, url_col: str = "url", transport_factory=UrllibTransport,
               params_col: str | None = None, partitions: int = 8,
               secret_params: dict | None = None, keep: list[str] | None = None) -> DataFrame:
    """GET every URL of ``df``; returns ``url, status, body, error`` per input row, after
    the ``keep`` columns, which are copied through.

    ``params_col`` names an optional map<string,string> column of query parameters.
    ``secret_params`` (such as an API key) are added to every request on the workers
    and never appear in the output; error texts are scrubbed of their values.
    """
    from pyspark.sql import types as T

    keep = [c for c in (keep or []) if c != url_col]
    cols = list(dict.fromkeys([url_col] + ([params_col] if params_col else []) + keep))
    secrets = dict(secret_params or {})
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])

    def fetch(batches: Iterator) -> Iterator:
        import pandas as pd
        transport = transport_factory()
        for pdf in batches:
            out = []
            for i in range(len(pdf)):
                url = pdf[url_col].iloc[i]
                params = dict(pdf[params_col].iloc[i] or {}) if params_col else {}
                params.update(secrets)
                status, body, error = transport.get(url, params or None)
                if error:
                    for value in secrets.values():
                        error = error.replace(str(value), "***")
                out.append([pdf[c].iloc[i] for c in keep] + [url, status, body, error])
            yield pd.DataFrame(out, columns=keep + ["url", "status", "body", "error"])

    return df.select(*cols).repartition(partitions).mapInPandas(fetch, schema)
