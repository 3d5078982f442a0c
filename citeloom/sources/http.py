"""Plain HTTP clients to plug into the lookup, download and convert jobs. They run on the executors."""

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib import request as urllib_request
from urllib.error import HTTPError
from urllib.parse import quote

from citeloom.operators.calls import ServiceCall, ServiceResponse
from citeloom.operators.fetching import FetchRequest, FetchResponse

# Status codes that indicate a transient failure.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

_JSON_HEADERS = {"Content-Type": "application/json"}


@dataclass(frozen=True)
class HttpClient:
    """Sends requests with a timeout and backoff between retries.

    Attributes:
        timeout: Seconds to wait for a response.
        wait: Base retry delay in seconds.
        tries: Maximum attempts per service call. Downloads use their fetcher's retry policy instead.
        headers: Headers sent with every request, such as an API key.
        opener: Opens a ``urllib`` request.
    """

    timeout: float = 30.0
    wait: float = 2.0
    tries: int = 8
    headers: Mapping[str, str] = field(
        default_factory=lambda: {"User-Agent": "citeloom"}
    )
    opener: Callable = urllib_request.urlopen

    def fetch(self, request: FetchRequest) -> FetchResponse:
        """Make one download attempt. Can be used as a ``Fetcher``."""
        if request.attempt > 1:
            time.sleep(self.wait)
        headers = {
            "Accept": "application/pdf, */*",
            "Origin": request.origin,
            "Referer": request.referer,
        }
        return self._send(
            request.url, None, {name: value for name, value in headers.items() if value}
        )

    def ask(
        self, endpoint_urls: Mapping[str, str], call: ServiceCall
    ) -> ServiceResponse:
        """Send one request to the call's endpoint, for use in a ``Service``. A URL with ``{id}`` takes a single id."""
        url = endpoint_urls[call.endpoint]
        if "{id}" in url:
            status, _, body, _ = self._send(
                url.replace("{id}", quote(call.ids[0], safe="")), None, {}
            )
            return ServiceResponse(status, [json.loads(body)] if status == 200 else ())
        status, _, body, _ = self._send(
            url, json.dumps({"ids": call.ids}).encode(), _JSON_HEADERS
        )
        return ServiceResponse(status, json.loads(body) if status == 200 else ())

    def post_ids(self, url: str, ids: list[str]) -> list[dict | None]:
        """Fetch the records for ``ids`` from a batch endpoint."""
        body = json.dumps({"ids": ids}).encode()
        return json.loads(self._call(url, body, _JSON_HEADERS).payload)

    def get_each(
        self, url_template: str, ids: list[str]
    ) -> list[dict | Exception | None]:
        """Fetch each id by substituting it for ``{id}``. Returns None for unknown ids and the exception for failed ones."""
        results: list[dict | Exception | None] = []
        for record_id in ids:
            try:
                response = self._call(
                    url_template.replace("{id}", quote(record_id, safe="")),
                    None,
                    {},
                    accepted=(200, 404),
                )
                results.append(
                    json.loads(response.payload)
                    if response.http_status == 200
                    else None
                )
            except (OSError, ValueError) as error:
                results.append(error)
        return results

    def convert(self, url: str, pdfs: Sequence[bytes]) -> list[bytes | Exception]:
        """Upload each PDF to a conversion service as the form field ``input``."""
        boundary = uuid.uuid4().hex
        part_header = f'--{boundary}\r\nContent-Disposition: form-data; name="input"; filename="paper.pdf"\r\n\r\n'
        closing_boundary = f"\r\n--{boundary}--\r\n"
        headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
        results: list[bytes | Exception] = []
        for pdf in pdfs:
            try:
                results.append(
                    self._call(
                        url,
                        part_header.encode() + pdf + closing_boundary.encode(),
                        headers,
                    ).payload
                )
            except OSError as error:
                results.append(error)
        return results

    def _call(
        self,
        url: str,
        body: bytes | None,
        headers: Mapping[str, str],
        accepted: Sequence[int] = (200,),
    ) -> FetchResponse:
        last_error = None
        for attempt in range(self.tries):
            time.sleep(self.wait * attempt)
            try:
                response = self._send(url, body, headers)
            except (OSError, HTTPException) as error:
                last_error = str(error)
                continue
            if response.http_status in accepted:
                return response
            last_error = f"HTTP {response.http_status}"
            if response.http_status not in RETRY_STATUSES:
                break
        raise ConnectionError(f"{last_error} from {url}")

    def _send(
        self, url: str, body: bytes | None, headers: Mapping[str, str]
    ) -> FetchResponse:
        # Manifests are edited by hand, and urllib would also open file: and ftp: URLs.
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP URL: {url}")
        request = urllib_request.Request(
            quote(url, safe="%/:?#[]@!$&'()*+,;="), body, {**self.headers, **headers}
        )
        try:
            response = self.opener(request, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            return FetchResponse(
                response.status, response.headers.get("Content-Type"), response.read()
            )
