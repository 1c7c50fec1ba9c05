"""The jobs: each builds one lazy DataFrame plan over the marketplace tables."""
