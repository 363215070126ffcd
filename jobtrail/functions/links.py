"""Expressions for the URLs that the client derives from its connection settings."""

from jobtrail.functions.text import trim_whitespace


def history_link(history_url: str, app_id: str) -> str:
    """Build an application's history server URL; null if either input is null or empty."""
    base_url = rf"regexp_replace({trim_whitespace(history_url)}, r'/\z', '')"
    link = f"concat({base_url}, '/history/', {app_id}, '/1/')"
    return f"IF({history_url} != '' AND {app_id} != '', {link}, NULL)"


def api_url(server_url: str) -> str:
    """Build the base URL of the batch server's REST API."""
    return f"""concat({server_url},
                      IF(endswith({server_url}, '/'), '', '/'),
                      IF(contains({server_url}, '/api/v1'), '', 'api/v1'))"""
