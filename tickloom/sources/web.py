"""HTTP transport for calls to external services."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

from tickloom.sources.calls import Reply


@dataclass(frozen=True)
class HttpGet:
    """A transport that sends each request as an HTTP GET.

    `url` may contain request parameter placeholders: `HttpGet("{feed_url}")` downloads each feed.
    `query` maps the service's query keys to request parameters, such as `{"name": "symbol"}`.
    `credentials` are headers that are excluded from the repr and not forwarded on redirects.
    """

    url: str
    query: Mapping[str, str] = field(default_factory=dict)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    user_agent: str = "tickloom"
    timeout_seconds: float = 10

    def __call__(self, parameters: Mapping[str, Any]) -> Reply:
        request = Request(
            self._address(parameters), headers={"User-Agent": self.user_agent}
        )
        for header, value in self.credentials.items():
            request.add_unredirected_header(header, value)
        try:
            response = urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            response = error_response
        with response:
            return Reply(
                response.status, response.read(), response.headers.get_content_charset()
            )

    def _address(self, parameters: Mapping[str, Any]) -> str:
        parts = urlsplit(self.url.format_map(parameters).strip())
        # URLs come from input data, so restrict the scheme to prevent reads of executor-local files.
        if parts.scheme not in ("http", "https"):
            raise ValueError("Only http and https addresses are fetched")
        extra_query = urlencode(
            {key: parameters[name] for key, name in self.query.items()}
        )
        return parts._replace(
            query="&".join(filter(None, [parts.query, extra_query]))
        ).geturl()
