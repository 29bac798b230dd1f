"""Place name resolution: match spelling variants of the same station or intersection."""
