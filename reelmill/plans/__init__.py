"""Business rules for film data and the jobs built on them: cleaning, reconciling, loading and updating."""
