"""Record linkage for people registered under multiple patient ids."""
