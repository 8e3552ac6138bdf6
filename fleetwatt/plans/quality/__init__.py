"""The transit authority's service-quality cases and the monthly scorecard that determines operator payments."""
