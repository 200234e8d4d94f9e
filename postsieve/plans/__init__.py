"""Jobs that combine operators with stored state and are safe to rerun after an interruption."""
