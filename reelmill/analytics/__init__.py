"""Movie, user and tag reports, implemented as DataFrame transformations."""
