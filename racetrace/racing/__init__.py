"""Racing domain logic, implemented as DataFrame transformations."""
