"""Models trained on CORE and mart data. Training and scoring both run in the executor JVMs."""
