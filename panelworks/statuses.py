"""Status codes and the error prefix shared by all tasks in the run ledger."""

NO_RUN = -1
SUCCESS = 1
# Runs start with this status, so a run that crashes before closing is reported as failed.
FAILED = 2
# Valid in the ledger and in rules; its meaning is defined by the task that writes it.
CUSTOM = 3

LEDGER_STATUSES = (SUCCESS, FAILED, CUSTOM)
RULE_STATUSES = (NO_RUN, SUCCESS, FAILED, CUSTOM)

# A failed run's message is this prefix followed by the error.
ERROR_PREFIX = "An error occurred:\n"
