"""Case jobs composed from the operators: summary, dispatch, worker and monitoring."""
