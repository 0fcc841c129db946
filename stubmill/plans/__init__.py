"""Model orchestration: full or partial runs, with optional checks, in production or pull request namespaces."""
