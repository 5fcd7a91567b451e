"""Composed jobs: the listing silver and gold builds, the declarative flow and the job runner."""
