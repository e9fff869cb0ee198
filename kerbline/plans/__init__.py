"""Query introspection: size estimates, observed metrics and executed plans."""
