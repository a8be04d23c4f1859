"""IP geolocation: provider lookups, response parsing, caching and enrichment."""
