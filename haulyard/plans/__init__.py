"""End-to-end pipelines that build a domain's tables in dependency order."""
