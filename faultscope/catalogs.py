"""Rule catalogs used by the triage jobs.

Every catalog is plain data: keys, order, numbers and short labels decide
classifications; the sentences tell a triager where to look and what to do.  Each catalog is small and
fixed, so jobs turn it into literal column expressions (``when`` chains and
literal maps) that stay inside whole-stage code generation instead of joins.
The triage operators take other catalogs of the same shape as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """One crash signature: matched as a literal, case-folded substring."""

    pattern: str
    severity: int
    confidence: float
    category: str
    cause: str
    hint: str
    solutions: tuple[str, ...]


# Crash signatures in match order (first match wins):
# pattern, severity 1-4, base confidence, risk category.
SIGNATURES: tuple[Signature, ...] = (
    Signature(
        "SIGSEGV/NullPtr", 4, 0.92, "Memory",
        "The process touched an address that it does not own, most often close to zero",
        "Print the faulting instruction and its registers: a small address means a missing object, a wild one a stale pointer.",
        ("Find out in frame 0 which variable held the bad address",
         "Follow that variable up the stack to the call that should have set it",
         "Reject the missing value where it enters the module",
         "Keep the input that led here as a regression test"),
    ),
    Signature(
        "SIGFPE/DivZero", 3, 0.88, "Logic",
        "An integer division ran with a divisor of zero",
        "Look at the operands in frame 0 and ask which reading or setting was zero that should never be.",
        ("Trace where the zero came from: configuration, sensor or empty list",
         "Decide what the result should be in that case and return it early",
         "Add the zero case to the unit tests of the formula"),
    ),
    Signature(
        "StackOverflow", 4, 0.85, "Memory",
        "The thread used up its stack",
        "Count how often the same functions repeat in the backtrace; without repeats, one frame is too big.",
        ("Name the cycle of functions that repeats in the backtrace",
         "Give that cycle a depth limit and an error for deeper input",
         "Take arrays of several kilobytes off the stack",
         "Measure the deepest stack use in the load test"),
    ),
    Signature(
        "HeapCorrupt", 4, 0.90, "Memory",
        "The allocator found its own records damaged",
        "The crash shows the victim, not the culprit: repeat the run with an address sanitizer to catch the first bad write.",
        ("Reproduce the crash with an address sanitizer build",
         "Compare sizes at the allocation and at the write that it reports",
         "Check who frees the block, and whether two owners do",
         "Search the crash history for other victims of the same build"),
    ),
    Signature(
        "Assert/Abort", 2, 0.80, "Logic",
        "The program stopped itself because a condition that it relies on was false",
        "The message before the abort names the condition; work out which caller broke it.",
        ("Read the condition and its values from the last log lines",
         "Find the caller that passed the state on",
         "Turn the abort into an error reply if outside data can trigger it",
         "Keep the check if only a bug can trigger it"),
    ),
    Signature(
        "Deadlock", 3, 0.75, "System",
        "Threads hold locks that other waiting threads need",
        "List the stacks of all threads and note for each which lock it waits for and which it holds.",
        ("Draw the circle of waiting threads from their stacks",
         "Make the rarer code path take its locks in the order of the common one",
         "Release locks before calling into other modules",
         "Log waits of more than a second with the lock's name"),
    ),
)

# The signature given to a crash that matches none of SIGNATURES.
UNKNOWN_SIGNATURE = Signature(
    "Unknown", 1, 0.30, "Unknown",
    "None of the rules knows this crash",
    "Check first whether other devices report the same text; a shared one deserves a rule of its own.",
    ("Search the crash history for the same text",
     "Compare the software versions of the devices concerned",
     "Open one core and note the top three functions",
     "Write a rule once the cause is known"),
)

# Solutions offered for a crash type that no signature pattern contains.
SIGNATURE_DEFAULT_SOLUTIONS: tuple[str, ...] = (
    "Collect a core dump of the next occurrence",
    "Note what the device was doing in the minute before",
    "Ask the owners of the crashing program",
)

# Load-based confidence boosts: category, load column, threshold, added
# confidence and the suffix appended to the cause.  Confidence is capped at 1.
MEMORY_BOOST = ("Memory", "mem_usage", 90.0, 0.08, " [Memory Exhaustion Critical]")
SYSTEM_BOOST = ("System", "cpu_usage", 85.0, 0.05, " [High System Load]")

# Severity number to label.
SEVERITY_LABELS = {4: "CRITICAL", 3: "HIGH", 2: "MEDIUM"}
SEVERITY_DEFAULT_LABEL = "LOW"

# Load risk thresholds on the larger of cpu and mem, checked in order.
RISK_THRESHOLDS = ((90.0, "CRITICAL"), (70.0, "HIGH"), (50.0, "MEDIUM"))
RISK_DEFAULT = "LOW"


@dataclass(frozen=True)
class Playbook:
    """A solution proposal keyed by an exact crash type."""

    key: str
    risk: str
    immediate: tuple[str, ...]
    preventive: tuple[str, ...]
    embedded: tuple[str, ...]
    fix_time: str
    testing: str


# Solution playbook, keyed by the exact crash type:
# key, risk, immediate / preventive / embedded actions, fix time.
PLAYBOOK: tuple[Playbook, ...] = (
    Playbook(
        "SIGSEGV/NullPtr", "HIGH",
        ("Read the bad address and the variable behind it from the core",
         "Return an error where the object can be missing",
         "Ship the fix to the devices that crash most"),
        ("Make functions that may find nothing say so in their return type",
         "Turn on compiler warnings for unchecked results",
         "Feed truncated and empty messages to the parsers in nightly tests",
         "Review places that keep pointers into containers"),
        ("Leave the first page unmapped so that such accesses always trap",
         "Save the fault address and program counter across the restart",
         "Restart only the task concerned if the system allows it",
         "Count restarts and stay in a safe mode after the third"),
        "2-4 hours",
        "Replay the recorded input and one message with each optional field missing",
    ),
    Playbook(
        "SIGFPE/DivZero", "MEDIUM",
        ("Find the divisor in frame 0",
         "Skip the calculation while its input is zero",
         "Tell operators which setting must not be zero"),
        ("Refuse zero when the setting is saved",
         "Give rates and averages a defined value for no samples",
         "Test formulas with zero, one and the largest value"),
        ("Check whether the processor traps or silently returns a value",
         "Treat a sensor that reads exactly zero for long as failed",
         "Keep the last good result while the input is invalid"),
        "1-2 hours",
        "Run the calculation on zero and on an empty list of samples",
    ),
    Playbook(
        "StackOverflow", "CRITICAL",
        ("Name the functions that repeat in the backtrace",
         "Reject input that nests deeper than any real document",
         "Double the thread's stack until the fix is out"),
        ("Let the compiler report frames above one kilobyte",
         "Walk trees with an explicit list of open nodes",
         "Record the deepest stack use of every release"),
        ("Fill stacks with a pattern at start and measure what is left",
         "Put an inaccessible page below each task's stack",
         "Keep interrupt handlers free of local buffers",
         "Work out the worst call chain of each task from the map file"),
        "4-8 hours",
        "Feed input nested a thousand levels deep and watch the stack's low mark",
    ),
    Playbook(
        "HeapCorrupt", "CRITICAL",
        ("Run the failing scenario with an address sanitizer",
         "Roll back the latest change to buffer handling if crashes began with it",
         "Keep several cores, as each may show another victim"),
        ("Pass lengths along with buffers",
         "Give each object one owner that frees it",
         "Fuzz the code that copies received data",
         "Run one test device in ten with heap checks on"),
        ("Let the allocator put known values around each block",
         "Check those values when the system is idle",
         "Keep calibration data out of the heap",
         "Reboot at a planned time rather than run on a damaged heap"),
        "6-12 hours",
        "Let the sanitizer build run the full scenario overnight",
    ),
    Playbook(
        "Deadlock", "HIGH",
        ("Save the stacks of all threads before restarting",
         "Restart the hung service",
         "Turn off the feature that takes the second lock, if it can wait"),
        ("Write down the order in which locks may be taken",
         "Hold no lock during network or disk access",
         "Hand work over through queues instead of shared state",
         "Run the thread sanitizer on the integration tests"),
        ("Let the watchdog expect a sign of life from every task",
         "Store which task missed it before the reset",
         "Choose mutexes that lend the waiting task's priority",
         "Never wait for a lock inside an interrupt"),
        "4-6 hours",
        "Run both code paths against each other for an hour with random delays",
    ),
)

# Proposal for a crash type that is not a playbook key.
PLAYBOOK_DEFAULT = Playbook(
    "", "UNKNOWN",
    ("Group the crash with others of the same text", "Get a core from one of the devices"),
    ("Add the missing context to the crash message", "Write a playbook entry when the cause is found"),
    ("Check power supply and temperature at the time", "Compare with devices of the same batch"),
    "2-4 hours",
    "Repeat the last recorded actions on a test device",
)

# Immediate actions for a crash type that is not a playbook key.
QUICK_FIX_DEFAULT: tuple[str, ...] = (
    "Restart the program and watch whether the crash returns",
    "Save the log of the last ten minutes",
    "Report the crash text to the owning team",
)

# Embedded-system impact classes, chosen by case-sensitive substring in
# this order: class name and the substrings that select it.
IMPACT_CLASSES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("memory", ("Memory", "Heap")),
    ("stack", ("Stack",)),
    ("deadlock", ("Deadlock",)),
)
IMPACT_DEFAULT_CLASS = "default"

# One impact note per class.
IMPACT_NOTES = {
    "memory": "Data on the device can no longer be trusted: restart it and compare stored settings with the server's.",
    "stack": "Neighbouring tasks may have been overwritten: restart the whole device, not just the program.",
    "deadlock": "The device looks alive but does no work: only a watchdog or a person will notice.",
    "default": "The program is down until it is restarted; other parts of the device go on.",
}

# Four embedded recommendations per impact class, in order.
EMBEDDED_RECOMMENDATIONS = {
    "memory": ("Compare checksums of stored settings at every start",
               "Reserve fixed buffers for messages of known size",
               "Log free memory once an hour",
               "Mark code and constants read-only"),
    "stack": ("Report each task's unused stack with the daily status",
              "Leave a quarter of every stack free in the worst test",
              "Ban recursion in code that handles interrupts",
              "Recheck stack sizes after each compiler update"),
    "deadlock": ("Feed the watchdog from the main loop only when all tasks report",
                 "Keep a ring buffer of the last lock operations",
                 "Set an upper limit for every wait",
                 "Test with the slowest storage card in use"),
    "default": ("Keep the reason of the last restart where it survives power loss",
                "Upload cores when the device is back on the network",
                "Delay restarts a little longer after each crash",
                "Send the firmware version with every report"),
}

# System impact sentences for loads above 90 percent.
CPU_WARNING = "The processor was saturated, so timeouts around this crash may be its effect, not its cause."
MEM_WARNING = "Memory was nearly full, so look for failed allocations before this crash."


# Seed keys of the cause model, in order, with the short label that starts
# each seed cause ("<label> - <detail>").
SEED_MODEL: tuple[tuple[str, str, str], ...] = (
    ("segmentation fault", "Memory access violation", "an address outside the process was read or written"),
    ("division by zero", "Arithmetic error", "a divisor was zero"),
    ("illegal instruction", "CPU instruction error", "the processor met bytes that are no code for it"),
    ("stack overflow", "Stack exhaustion", "calls nested deeper than the stack allows"),
    ("heap corruption", "Memory management error", "the allocator's records were overwritten"),
    ("deadlock", "Synchronization error", "no thread could get the lock it waited for"),
    ("assertion failure", "Logic error", "a condition that the code relies on was false"),
    ("bus error", "Memory alignment error", "the address did not fit the size of the access"),
)

# Model solutions, keyed by the exact cause text they are looked up with.
MODEL_SOLUTIONS = {
    "Memory access violation": (
        "Look up the faulting address in the core's memory map",
        "Find the last write to the pointer",
        "Repeat the run under an address sanitizer",
        "Check what changed in that module since the last good release",
    ),
    "Arithmetic error": (
        "Print the operands of the failing instruction",
        "Find the input that made the divisor zero",
        "Define the result for that input",
    ),
    "Stack exhaustion": (
        "Count repeated functions in the backtrace",
        "Limit the depth of nested input",
        "Look for large local arrays",
        "Compare the thread's stack size with the default",
    ),
}
# Advice for a predicted cause with no entry in MODEL_SOLUTIONS.
MODEL_GENERIC_SOLUTION = "Compare the crash with earlier ones of the same cause"
MODEL_UNKNOWN_CAUSE = "Unknown cause"

# Words the keyword extractor drops besides words of two bytes or fewer.
STOP_WORDS = ("the", "and", "for", "are")

# Similarity above which a model key counts as similar.
SIMILAR_THRESHOLD = 0.3


@dataclass(frozen=True)
class SignalPattern:
    name: str
    number: int
    severity: int
    description: str
    hint: str


# Signal patterns in order: name, signal number, severity.
SIGNAL_PATTERNS: tuple[SignalPattern, ...] = (
    SignalPattern("SIGSEGV", 11, 4, "The kernel refused a memory access",
                  "Compare the fault address with the memory map"),
    SignalPattern("SIGFPE", 8, 3, "An arithmetic instruction had no valid result",
                  "Inspect the operands of the failing instruction"),
    SignalPattern("SIGILL", 4, 3, "The processor could not decode an instruction",
                  "Check that the binary was built for this processor"),
    SignalPattern("SIGABRT", 6, 2, "The program gave up by itself",
                  "Read its last message before the abort"),
    SignalPattern("SIGBUS", 7, 4, "Memory behind a valid address could not be reached",
                  "Look for a mapped file that was truncated"),
    SignalPattern("SIGPIPE", 13, 1, "The reader of a pipe or socket had gone",
                  "Find out why the other side closed first"),
    SignalPattern("SIGTERM", 15, 1, "Another process asked this one to end",
                  "See which service manager or script sent it"),
    SignalPattern("SIGINT", 2, 1, "Someone pressed the interrupt key",
                  "No crash unless cleanup failed"),
    SignalPattern("Stack Overflow", 11, 4, "The access hit the guard page below the stack",
                  "Compare the stack pointer with the stack's limits"),
    SignalPattern("Heap Corruption", 11, 4, "The allocator followed a damaged link",
                  "Find the first bad write with a sanitizer"),
    SignalPattern("Null Pointer", 11, 4, "The address was within the first page",
                  "See which member was read from the missing object"),
    SignalPattern("Use After Free", 11, 4, "The block belonged to someone else by then",
                  "Find the code that freed it"),
)
SIGNAL_UNKNOWN = SignalPattern("Unknown", 0, 1, "No pattern covers this signal", "Look the number up in the system's manual")

# Linux signal names for numbers 1 to 31, in number order.
LINUX_SIGNAL_NAMES: tuple[str, ...] = (
    "SIGHUP", "SIGINT", "SIGQUIT", "SIGILL", "SIGTRAP", "SIGABRT", "SIGBUS", "SIGFPE",
    "SIGKILL", "SIGUSR1", "SIGSEGV", "SIGUSR2", "SIGPIPE", "SIGALRM", "SIGTERM", "SIGSTKFLT",
    "SIGCHLD", "SIGCONT", "SIGSTOP", "SIGTSTP", "SIGTTIN", "SIGTTOU", "SIGURG", "SIGXCPU",
    "SIGXFSZ", "SIGVTALRM", "SIGPROF", "SIGWINCH", "SIGIO", "SIGPWR", "SIGSYS",
)
SIGNAL_NAME_UNKNOWN = "UNKNOWN"

# Signal name to number for core metadata (names outside give 0).
METADATA_SIGNAL_NUMBERS = {
    "SIGSEGV": 11, "SIGFPE": 8, "SIGILL": 4, "SIGABRT": 6,
    "SIGBUS": 7, "SIGTERM": 15, "SIGPIPE": 13, "SIGINT": 2,
}

# Signal name to number for debugger transcripts (names outside give 0).
TRANSCRIPT_SIGNAL_NUMBERS = {
    "SIGSEGV": 11, "SIGABRT": 6, "SIGFPE": 8, "SIGILL": 4,
    "SIGBUS": 7, "SIGKILL": 9, "SIGTRAP": 5, "SIGTERM": 15,
}


# Fault-injection categories by id 0-17: name, severity, signal number.
FAULT_CATEGORIES: tuple[tuple[str, int, int], ...] = (
    ("Segmentation Fault", 4, 11),
    ("Integer Division by Zero", 3, 8),
    ("Illegal Instruction", 3, 4),
    ("Stack Overflow", 4, 11),
    ("Heap Corruption", 4, 11),
    ("Deadlock / Infinite Loop", 1, 0),
    ("Assertion Failure", 1, 6),
    ("Random Math Fault", 1, 8),
    ("System Call Failure", 1, 0),
    ("Access Violation", 4, 11),
    ("Invalid Handle Usage", 1, 0),
    ("Stack Buffer Overflow", 1, 11),
    ("Bus Error", 4, 0),
    ("Double Free", 3, 0),
    ("Use After Free", 3, 0),
    ("Abort Signal", 2, 0),
    ("Kill Signal", 2, 0),
    ("Timeout", 1, 0),
)
# Name, severity and signal for ids outside the table.
FAULT_CATEGORY_UNKNOWN = ("Unknown", 2, 0)

# Description and hint for categories 0-11; ids from 12 share the defaults.
FAULT_CATEGORY_TEXT: tuple[tuple[str, str], ...] = (
    ("The rig wrote to an address it does not own", "Expect a core with the address in frame 0"),
    ("The rig divided an integer by zero", "Expect an arithmetic signal"),
    ("The rig ran bytes that are no instruction", "Expect a program counter outside the code"),
    ("The rig called itself without end", "Expect hundreds of equal frames"),
    ("The rig damaged the allocator's records", "Expect the crash at a later allocation"),
    ("The rig stopped making progress", "Expect no core; check the watchdog's log"),
    ("The rig made a check fail", "Expect the condition in the log"),
    ("The rig computed with values out of range", "Expect odd results before any signal"),
    ("The rig provoked an error of the kernel", "Expect an error code, not a core"),
    ("The rig read a page without permission", "Expect the page in the memory map"),
    ("The rig used a handle that was closed", "Expect an error code from the next call"),
    ("The rig wrote past a local array", "Expect a broken return address"),
)
FAULT_CATEGORY_DEFAULT_TEXT = ("The rig injected another kind of fault", "See the rig's manual for this number")


@dataclass(frozen=True)
class SnapshotRule:
    code: int
    label: str
    cause: str
    severity: str
    recommendation: str
    score: int


# Snapshot fault codes: code, label, severity, confidence score.
SNAPSHOT_RULES: tuple[SnapshotRule, ...] = (
    SnapshotRule(0, "Hardware exception", "Hardware exception: the processor rejected an instruction or its operands",
                 "HIGH", "Read the instruction at the program counter", 80),
    SnapshotRule(1, "Software assertion", "Software assertion: the program found its own state wrong",
                 "MEDIUM", "Find the caller that led to this state", 90),
    SnapshotRule(2, "Segmentation fault", "Segmentation fault: the address was not mapped for this access",
                 "CRITICAL", "Match the address with the memory map", 85),
    SnapshotRule(3, "Abort signal", "Abort signal: the program or its runtime library ended the process",
                 "HIGH", "Read the last log line before the abort", 75),
)
SNAPSHOT_UNKNOWN = SnapshotRule(-1, "Unknown", "Unknown cause", "LOW", "Compare with snapshots of the same function", 50)
# Adjustments applied in order, with the score capped at 100.
SNAPSHOT_MEMORY_SUFFIX = " + Memory exhaustion suspected"
SNAPSHOT_CPU_SUFFIX = " + High CPU load at crash time"

# Validity markers of a complete snapshot and the largest accepted age.
SNAPSHOT_KEY = 3735928559
SNAPSHOT_NOT_KEY = 559038736
SNAPSHOT_MAX_DEPTH = 32
SNAPSHOT_MAX_AGE_SECONDS = 604800
# Default reference time for snapshot age: 2026-06-01 00:00:00 UTC.
SNAPSHOT_DEFAULT_AS_OF = 1780272000

# Fields written by core-dump ingestion.
CORE_SEVERITY = "CRITICAL"
CORE_CONFIDENCE = 0.90
CORE_UNKNOWN_SIGNAL = "UNKNOWN_SIGNAL"
CORE_UNKNOWN_FUNCTION = "unknown_function"
CORE_DEFAULT_BINARY = "./binary"
CORE_DEFAULT_TIMESTAMP = "1970-01-01 00:00:00"
CORE_CAUSE_PREFIX = "Core dump: crash at "
CORE_SOLUTION = "Start at the top named frame of this core"
CORE_PRODUCER_TAG = "core-transcript-parser"
CORE_BACKTRACE_CHARS = 300
CORE_PARSE_ERROR = "no signal or backtrace frame found in debugger output"

# Most symbol lines read from one captured stack.
MAX_SYMBOL_FRAMES = 64

# The 13 columns of a crash report, in file order.
CRASH_COLUMNS: tuple[str, ...] = (
    "timestamp", "fault_type", "file", "line", "cpu_usage", "mem_usage",
    "probable_cause", "severity", "solution_hint", "confidence", "backtrace",
    "solution", "ml_prediction",
)

# Header names accepted for each crash column, in order of preference.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "timestamp": ("timestamp",),
    "fault_type": ("fault_type", "category_name", "category"),
    "file": ("file",),
    "line": ("line",),
    "cpu_usage": ("cpu_usage", "cpu"),
    "mem_usage": ("mem_usage", "mem"),
    "probable_cause": ("probable_cause", "cause", "description"),
    "severity": ("severity",),
    "solution_hint": ("solution_hint", "hint"),
    "confidence": ("confidence",),
    "backtrace": ("backtrace",),
    "solution": ("solution", "proposed_solution"),
    "ml_prediction": ("ml_prediction",),
}

# Producer tag written into the ml_prediction column by rule triage.
RULE_PREDICTION_PREFIX = "ML Analysis: "
RULE_PREDICTION_SUFFIX = "% confidence"

# Rows above which training from history runs.
HISTORY_MIN_ROWS = 10

