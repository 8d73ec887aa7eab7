"""Native column expressions that add no shuffle and run no Python on the executors."""
