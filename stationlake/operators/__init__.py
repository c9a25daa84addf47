"""DataFrame → DataFrame operators over the wide observations and long points shapes."""
