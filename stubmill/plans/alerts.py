"""Alerts for failed pipeline runs."""

from __future__ import annotations

import json
import logging
from urllib.request import Request, urlopen

from stubmill.plans.report import RunReport

logger = logging.getLogger(__name__)

TIMEOUT_SECONDS = 10


def format_failure_message(report: RunReport) -> str:
    """Format the run summary, followed by one line per failed model with its error or failing checks."""
    lines = [report.summary()]
    for model in report.failed_models:
        outcome = report[model]
        reason = outcome.error or "; ".join(
            str(result) for result in outcome.results if not result.passed
        )
        lines.append(f"{model}: {reason}")
    return "\n".join(lines)


def post_to_webhook(url: str, report: RunReport) -> None:
    """POST the message as ``{"text": ...}``. Delivery errors are only logged, so they don't mask the run failure."""
    body = json.dumps({"text": format_failure_message(report)}).encode()
    try:
        urlopen(
            Request(url, body, {"Content-Type": "application/json"}),
            timeout=TIMEOUT_SECONDS,
        ).close()
    except OSError as error:
        logger.warning("The alert could not be sent: %s", error)
