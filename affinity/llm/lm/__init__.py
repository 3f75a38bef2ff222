"""Language-model scoring using a backoff automaton, with n-gram counts sharded across the cluster."""
