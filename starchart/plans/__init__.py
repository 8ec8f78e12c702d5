"""The load pipeline: staging, dimension and fact steps, each committed atomically."""
