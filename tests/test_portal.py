"""Tests for the HTTP client, using stubbed responses instead of network calls."""

import email.message
import io
import ssl
import urllib.error
import urllib.request
import urllib.response

import pytest

from hazelot.plans.air_extract import fetch_and_download
from hazelot.sources.portal import HttpPortal
from tests.support import create_df, write_files, list_file_names, collect_sorted_rows


class StubHttpsHandler(urllib.request.BaseHandler):
    handler_order = 0

    def __init__(self, responses):
        self.answers, self.requests = list(responses), []

    def https_open(self, request):
        self.requests.append(request)
        stub_response = self.answers.pop(0)
        if isinstance(stub_response, Exception):
            raise urllib.error.URLError(stub_response)
        status, header_fields = (
            stub_response if isinstance(stub_response, tuple) else (stub_response, {})
        )
        headers = email.message.Message()
        for name, value in header_fields.items():
            headers[name] = value
        response = urllib.response.addinfourl(
            io.BytesIO(b"body"), headers, request.full_url, status
        )
        response.msg = "scripted"
        return response


def request(responses, url="https://portal.example/a.csv"):
    handler = StubHttpsHandler(responses)
    portal = HttpPortal(
        timeout_seconds=5, attempts=3, backoff_seconds=0, handlers=[lambda: handler]
    )
    return *portal.request(portal.opener(), url, b"".join), handler


@pytest.mark.parametrize(
    "setback",
    [
        503,
        429,
        TimeoutError(),
        (200, {"Content-Length": "99"}),
        (302, {"Location": "https://mirror.example/a.csv"}),
    ],
    ids=["unavailable", "throttled", "timeout", "cut short", "redirect"],
)
def test_request_succeeds_after_transient_failure_or_redirect(setback):
    assert request([setback, 200])[:2] == (b"body", None)


@pytest.mark.parametrize(
    ("answers", "error"),
    [
        ([404], "404"),
        ([206], "206"),
        ([500, 500, 500], "500"),
        ([ssl.SSLCertVerificationError("self-signed")], "self-signed"),
        ([(302, {"Location": "http://portal.example/a.csv"})], "unknown url type"),
        ([(302, {"Location": "file:///secret.csv"})], "not allowed"),
    ],
)
def test_permanent_failure_is_reported(answers, error):
    body, message, handler = request(answers)
    assert body is None and error in message
    assert len(handler.requests) == len(answers)


def test_request_encodes_url_once_and_sets_timeout():
    sent_request = request([200], "https://portal.example/ก b%20c.csv?a=1&b=/")[
        2
    ].requests[0]
    assert (sent_request.full_url, sent_request.timeout) == (
        "https://portal.example/%E0%B8%81%20b%20c.csv?a=1&b=/",
        5,
    )


def test_certificates_are_verified_and_file_urls_are_rejected():
    context = HttpPortal().tls_context()
    assert context.verify_mode == ssl.CERT_REQUIRED and context.check_hostname
    assert "unknown url type" in request([], f"file://{__file__}")[1]


def test_downloads_only_missing_files_and_retries_failures(spark, tmp_path):
    overlong_name = "x" * 300 + ".csv"
    links = [
        "pm_data_hourly-new.csv",
        "landed.csv",
        "late.csv",
        "data_dictionary.csv",
        overlong_name,
    ]
    page = "".join(f'<a href="{link}">' for link in links)
    site_dir = write_files(
        tmp_path / "site",
        {"index.html": page, links[0]: "new", "landed.csv": "changed"},
    )
    landing_dir = write_files(tmp_path / "landing", {"landed.csv": "as landed"})
    index_df = create_df(
        spark,
        "page_id bigint, url string",
        [(1, f"file://{site_dir}/index.html"), (2, f"file://{site_dir}/gone")],
    )

    def run_download():
        report_df = fetch_and_download(
            index_df, HttpPortal(schemes=["file"], connections=2), landing_dir
        )
        return collect_sorted_rows(report_df, "kind", "file_name", "outcome")

    common_outcomes = [
        ("file", overlong_name, "failed"),
        ("page", None, "downloaded"),
        ("page", None, "failed"),
    ]
    assert run_download() == [
        ("file", "late.csv", "failed"),
        ("file", "new.csv", "downloaded"),
        *common_outcomes,
    ]
    assert list_file_names(landing_dir) == ["landed.csv", "new.csv"]
    write_files(site_dir, {"late.csv": "late"})
    assert run_download() == [("file", "late.csv", "downloaded"), *common_outcomes]
    assert [
        (tmp_path / "landing" / name).read_text()
        for name in list_file_names(landing_dir)
    ] == ["as landed", "late", "new"]
