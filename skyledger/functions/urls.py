"""Request URLs for the weather service, relative to the configured endpoint.

No API key is ever placed in a column: the transport adds it when sending.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_url(endpoint: str, query: Column, dt: Column | None = None,
                aqi: Column | None = None) -> Column:
    """``<endpoint>?q=<url-encoded query>`` plus ``&dt=yyyy-MM-dd`` or ``&aqi=yes|no``."""
    parts = [F.lit(f"{endpoint}?q="), F.url_encode(query)]
    if dt is not None:
        parts += [F.lit("&dt="), F.date_format(dt, "yyyy-MM-dd")]
    if aqi is not None:
        parts += [F.lit("&aqi="), F.when(aqi, F.lit("yes")).otherwise(F.lit("no"))]
    return F.concat(*parts)
