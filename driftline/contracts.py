"""What each of the five raw feeds must hold.

A feed's Spark schema gives its columns in file order with the types they are declared as.  A field's
``comment`` says what it holds, and ``pii`` marks personal data; both stay on the silver columns.  The
files themselves deliver text only.  Keys, required columns and allowed values stand beside the schema;
errors are reported in the order in which the columns are listed here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StringType, StructField, StructType

PERSONAL = "pii"


def about(comment: str, personal: bool = False) -> dict:
    return {"comment": comment, PERSONAL: personal}


@dataclass(frozen=True, eq=False)  # told apart as objects, so that expressions can be kept per contract
class FeedContract:
    entity: str
    schema: StructType
    primary_key: tuple[str, ...]
    optional: frozenset[str]
    enums: dict[str, tuple[str, ...]]
    type_checked: tuple[str, ...]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c for c in self.schema.names if c not in self.optional)

    @property
    def source_file(self) -> str:
        return f"{self.entity}.csv"

    def delivered(self) -> StructType:
        """The schema of the raw file: the same columns, all text."""
        return StructType([StructField(c, StringType()) for c in self.schema.names])

    def type_of(self, column: str) -> str:
        return self.schema[column].dataType.simpleString()

    def allowing(self, **values: tuple[str, ...]) -> FeedContract:
        """This contract with further allowed values for the given enumerations."""
        return replace(self, enums=self.enums | {c: (*self.enums[c], *more) for c, more in values.items()})


APP_EVENTS = FeedContract(
    "app_events",
    StructType()
    .add("event_id", "string", metadata=about("One action of one user; corrections repeat it"))
    .add("event_ts", "timestamp", metadata=about("Moment of the action; UTC where no offset is given"))
    .add("user_id", "string", metadata=about("Who acted"))
    .add("workspace_id", "string", metadata=about("Where they acted, not always their own workspace"))
    .add("event_name", "string", metadata=about("What they did"))
    .add("project_id", "string", metadata=about("Project touched; empty for account actions"))
    .add("asset_type", "string", metadata=about("Kind of file uploaded or generated"))
    .add("experiment_id", "string", metadata=about("Experiment on screen at that moment"))
    .add("event_value", "long", metadata=about("How many items the action covered")),
    primary_key=("event_id",),
    optional=frozenset({"project_id", "asset_type", "experiment_id", "event_value"}),
    enums={
        "event_name": ("signup", "login", "create_project", "upload_asset", "generate_asset", "invite_collaborator",
                       "publish"),
        "asset_type": ("image", "video", "document"),
    },
    type_checked=("event_ts", "event_value"),
)

USERS_WORKSPACES = FeedContract(
    "users_workspaces",
    StructType()
    .add("user_id", "string", metadata=about("Account number of a person"))
    .add("email", "string", metadata=about("Login address; masked in silver", personal=True))
    .add("full_name", "string", metadata=about("Name as typed at signup; a pseudonym in silver", personal=True))
    .add("workspace_id", "string", metadata=about("Home workspace"))
    .add("workspace_name", "string", metadata=about("What the customer calls the workspace"))
    .add("role", "string", metadata=about("Rights within the home workspace"))
    .add("region", "string", metadata=about("Sales region; NA is North America"))
    .add("acquisition_channel", "string", metadata=about("Campaign or route that brought the signup"))
    .add("signup_date", "date", metadata=about("First day of the account"))
    .add("is_enterprise", "boolean", metadata=about("Whether an enterprise agreement covers the workspace")),
    primary_key=("user_id",),
    optional=frozenset({"is_enterprise"}),
    enums={
        "role": ("admin", "owner", "editor", "analyst"),
        "region": ("APAC", "EMEA", "NA"),
        "is_enterprise": ("true", "false"),
    },
    type_checked=("signup_date",),
)

SUBSCRIPTIONS = FeedContract(
    "subscriptions",
    StructType()
    .add("subscription_id", "string", metadata=about("One agreement; a workspace can hold several"))
    .add("workspace_id", "string", metadata=about("Workspace that pays"))
    .add("plan_tier", "string", metadata=about("Product level bought"))
    .add("status", "string", metadata=about("Whether payments are up to date"))
    .add("seats", "long", metadata=about("Most people who may use it at once"))
    .add("start_date", "date", metadata=about("First paid or trial day"))
    .add("renewal_date", "date", metadata=about("Next day on which it is charged"))
    .add("monthly_recurring_revenue", "long", metadata=about("Whole dollars a month; 0 during trials")),
    primary_key=("subscription_id",),
    optional=frozenset(),
    enums={
        "plan_tier": ("starter", "professional", "enterprise", "trial"),
        "status": ("active", "past_due", "cancelled"),
    },
    type_checked=("seats", "monthly_recurring_revenue", "start_date", "renewal_date"),
)

EXPERIMENTS = FeedContract(
    "experiments",
    StructType()
    .add("experiment_id", "string", metadata=about("Which test"))
    .add("workspace_id", "string", metadata=about("Workspace the person was in when drawn"))
    .add("user_id", "string", metadata=about("Person drawn into the test"))
    .add("experiment_name", "string", metadata=about("Title of the test in reports"))
    .add("variant", "string", metadata=about("Version shown to the person"))
    .add("assigned_at", "timestamp", metadata=about("Moment of the draw; conversions count from here")),
    primary_key=("experiment_id", "user_id"),
    optional=frozenset(),
    enums={"variant": ("control", "variant_a", "variant_b")},
    type_checked=("assigned_at",),
)

SUPPORT_FEEDBACK = FeedContract(
    "support_feedback",
    StructType()
    .add("ticket_id", "string", metadata=about("One conversation with support"))
    .add("created_at", "timestamp", metadata=about("Moment the first message came in"))
    .add("user_id", "string", metadata=about("Who wrote in"))
    .add("workspace_id", "string", metadata=about("Workspace they wrote from"))
    .add("product_area", "string", metadata=about("Part of the product it is about"))
    .add("priority", "string", metadata=about("Urgency set by support"))
    .add("resolution_status", "string", metadata=about("How far support has got"))
    .add("feedback_text", "string", metadata=about("The message, in any language"))
    .add("user_comment", "string", metadata=about("Later remark; people leave phone numbers here")),
    primary_key=("ticket_id",),
    optional=frozenset({"user_comment"}),
    enums={
        "priority": ("low", "medium", "high"),
        "resolution_status": ("open", "resolved", "escalated"),
        "product_area": ("editor", "billing", "collaboration", "onboarding", "analytics"),
    },
    type_checked=("created_at",),
)

FEEDS = {c.entity: c for c in (APP_EVENTS, USERS_WORKSPACES, SUBSCRIPTIONS, EXPERIMENTS, SUPPORT_FEEDBACK)}
ENTITIES = tuple(FEEDS)


def contract(entity: str) -> FeedContract:
    if entity not in FEEDS:
        raise KeyError(f"no contract for feed {entity!r}; known: {', '.join(FEEDS)}")
    return FEEDS[entity]
