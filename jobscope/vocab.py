"""Vocabularies and fixed labels.

These values define results: a posting's technologies, requirement flags,
role, tier and work mode all come from the lists below. They are plain data so
that a caller can pass a different vocabulary to any rule that uses one.
"""

from __future__ import annotations

# The 17 search terms of the crawler, in crawl order (term_rank 1..17).
SEARCH_TERMS = [
    "Data", "Data Engineer", "Data Analyst", "Datenanalyst", "Business Analyst", "BI",
    "Business Intelligence", "Analytics", "Analytics Engineer", "AI Engineer",
    "Artificial Intelligence", "Künstliche Intelligenz", "Web Analytics", "Webanalyst",
    "Digital Analytics", "Machine Learning", "Data Science",
]

# Listing cap per search term of one crawl run, counted before filtering.
LISTING_CAP_PER_TERM = 2500

# Title filter: a lowercased title must contain one of these substrings ...
TITLE_ALLOW = [
    "data", "analyst", "analyt", "engineer", "intelligence",
    "scientist", "bi", "developer", "entwicklung", "cloud",
    "analytics", "ml", "ai", "ki ", "künstliche intelligenz",
    "artificial", "business intelligence", "big data", "dwh",
    "data warehouse", "reporting", "dashboard", "statistics",
    "statist", "webanalyst", "digital analyt",
]

# ... and none of these.
TITLE_DENY = [
    "support", "helpdesk", "systemadministrator", "netzwerk",
    "hardware", "first-level", "anwendersupport",
    "ausbildung", "handelsfachwirt", "abiturientenprogramm",
    "duales studium b.a.", "verkäufer", "kaufmann", "kauffrau",
    "marktleiter", "betriebswirt", "filialteamleitung",
]

# Defaults the portal's listings take when a field is NULL or empty.
DEFAULT_TITLE = "Data Professional"
DEFAULT_COMPANY = "Exciting Company"
DEFAULT_LOCATION = "Germany"
NO_LINK = "No Link"
NOT_SPECIFIED = "Not specified"
NO_EXTERNAL_URL = "No external URL"
REMOTE_YES = "Fully Remote / Home office possible"
REMOTE_NO = "Not specified / On-site"

# Prefix of the portal's posting detail pages; the link of a listing is this
# prefix followed by its reference number.
DETAIL_URL_PREFIX = "https://stellen.jobportal.example/detail/"

# Constant source labels written into snapshot and pool metadata.
SNAPSHOT_SOURCE = "job portal search"
POOL_SOURCE = "job portal search, enriched"

# Technology labels and their synonyms, matched as substrings of the
# lowercased, whitespace-collapsed page text (37 labels, 166 synonyms).
TECH_KEYWORDS = {
    "Python": ["python", "pandas", "numpy", "scikit", "pyspark", "scipy", "statsmodels"],
    "R": [" r ", "r-studio", "rstudio", "ggplot2"],
    "SQL": ["sql", "postgres", "mysql", "oracle", "pl/sql", "tsql", "sqlite", "mariadb"],
    "Unix/Shell": ["unix", "command line", "kommandozeile", "bash", "shell", "powershell"],
    "Git/Version Control": ["git", "github", "gitlab", "bitbucket", "versionskontrolle"],
    "AWS": ["aws", "amazon web services", "aws s3", "s3 bucket", "ec2", "rds", "redshift", "glue", "lambda", "iam", "vpc"],
    "GCP": ["gcp", "google cloud", "google cloud platform", "bigquery", "vertex ai", "looker studio"],
    "Azure": ["azure", "microsoft azure", "synapse", "data factory", "azure devops"],
    "Terraform": ["terraform", "infrastructure as code", "iac"],
    "ETL/ELT": ["etl", "elt", "data pipeline", "datenpipeline", "data integration"],
    "Airflow": ["airflow", "apache airflow"],
    "Prefect/Dagster": ["prefect", "dagster"],
    "dbt": ["dbt", "data build tool", "data-build-tool"],
    "Webhooks/APIs": ["webhook", "webhooks", "rest api", "rest-api", "api integration"],
    "n8n/Low-Code": ["n8n", "low-code", "low code", "workflow-automatisierung", "make.com", "zapier"],
    "Spark": ["spark", "apache spark", "pyspark"],
    "Databricks": ["databricks"],
    "Kafka": ["kafka", "apache kafka", "event streaming", "data streaming"],
    "Snowflake": ["snowflake", "snowflake data cloud"],
    "Microsoft Fabric": ["fabric", "microsoft fabric", "ms fabric"],
    "Hadoop/Hive": ["hadoop", "hive", "mapreduce"],
    "NoSQL": ["nosql", "mongodb", "cassandra", "redis", "dynamodb"],
    "Docker": ["docker", "docker-compose", "docker compose"],
    "Kubernetes": ["kubernetes", "k8s", "helm"],
    "Power BI": ["power bi", "powerbi", "ms power bi", "dax"],
    "Tableau": ["tableau", "tableau desktop", "tableau server"],
    "Metabase": ["metabase"],
    "Qlik": ["qlik", "qlikview", "qliksense", "qlik sense"],
    "Looker": ["looker", "google looker"],
    "Excel": ["excel", "tabellenkalkulation", "vba", "spreadsheets"],
    "Machine Learning": ["machine learning", "ml", "scikit-learn", "regression", "classification", "clustering", "k-means", "random forest"],
    "Deep Learning": ["deep learning", "tensorflow", "keras", "pytorch", "neural networks", "neuronale netze"],
    "NLP": ["nlp", "natural language processing", "text mining", "textanalyse"],
    "Time Series": ["time series", "zeitreihen", "zeitreihenanalyse", "forecasting"],
    "LLM & Prompting": ["llm", "large language model", "prompt engineering", "structured prompting", "prompting", "gpt-4", "claude"],
    "AI Agents": ["ai agents", "ki-agenten", "ki agenten", "autonomous agents", "langchain", "crewai", "autogen"],
    "RAG & Vector DBs": ["rag", "retrieval-augmented", "knowledge engineering", "rag canvas", "vector database", "chromadb", "pinecone"],
}

# Short synonyms that only count as whole words (no letter, digit or
# underscore on either side).
WHOLE_WORD_SYNONYMS = ["etl", "elt", "rag", "git", "ml", "aws", "rds", "glue", "iam", "vpc"]

# Label given to a posting whose text names no technology.
FALLBACK_TECH = "Classic Tools / Open Research"

# All fallback labels found in the technology bridge; none is a real technology.
FALLBACK_LABELS = [
    "Classic Tools / Open Research",
    "Klassische Tools / Open Research",
    "Klassische Tools / Offene Recherche",
]

# Technology groups of the penetration report.
CONCEPT_TECHS = [
    "ETL/ELT", "Machine Learning", "Deep Learning", "NLP", "Time Series",
    "LLM & Prompting", "AI Agents", "RAG & Vector DBs",
]
BI_TECHS = ["Power BI", "Tableau", "Looker", "Metabase", "Qlik", "Excel"]
CLOUD_TECHS = ["AWS", "Azure", "GCP"]

# Formal-requirement flags: pool column and its keywords, matched as
# substrings of the lowercased, whitespace-collapsed text.
REQUIREMENT_KEYWORDS = {
    "matches_wirtschaftsinformatik": ["wirtschaftsinformatik", "business informatics"],
    "matches_informatik": ["informatik", "computer science", "tech-studium", "software engineering"],
    "matches_mathematik_statistik": ["mathematik", "statistik", "mathematics", "statistics", "data science studium"],
    "verlangt_studium": ["abgeschlossenes studium", "hochschulstudium", "universitätsabschluss", "bachelor", "master", "diplom", "studium", "degree", "university degree"],
    "requires_bachelor": ["bachelor", "b.sc.", "b.a."],
    "requires_master": ["master", "m.sc.", "m.a."],
    "requires_phd": ["phd", "promotion", "dr.", "doctorate", "wissenschaftlicher mitarbeiter"],
    "eu_ai_act_relevant": ["eu ai act", "ai act", "ki-gesetz", "ki governance", "ai governance", "ai-act"],
    "data_governance_required": ["data governance", "daten-governance", "datenschutz", "gdpr", "dsgvo", "data privacy"],
    "focuses_on_data_quality": ["data quality", "datenqualität", "data qa", "data cleaning", "datenbereinigung"],
}

# Requirement bridge: flag column, requirement name, category (eight flags;
# the bachelor and master flags do not reach the bridge).
REQUIREMENT_BRIDGE = [
    ("matches_wirtschaftsinformatik", "Wirtschaftsinformatik", "Education"),
    ("matches_informatik", "Informatik", "Education"),
    ("matches_mathematik_statistik", "Mathematik/Statistik", "Education"),
    ("verlangt_studium", "Abgeschlossenes Studium", "Education"),
    ("requires_phd", "Promotion/PhD", "Education"),
    ("eu_ai_act_relevant", "EU AI Act Compliance", "Governance & Quality"),
    ("data_governance_required", "Data Governance & Privacy", "Governance & Quality"),
    ("focuses_on_data_quality", "Data Quality & QA", "Governance & Quality"),
]

# Experience level rules, first match wins. Title words and text phrases are
# whole words of the lowercased text.
EXPERIENCE_TITLE_RULES = [
    ("Lead", ["lead", "principal", "chief", "head", "leiter", "teamlead", "manager", "architect", "cto"]),
    ("Senior", ["senior", "sr", "experienced", "erfahren", "professional", "expert"]),
    ("Junior", ["junior", "jr", "entry", "trainee", "absolvent", "praktikum", "praktikant", "associate"]),
]
EXPERIENCE_TEXT_LEAD = ["teamleitung", "abteilungsleitung", "fachliche leitung", "führungsverantwortung", "personalverantwortung"]
EXPERIENCE_TEXT_SENIOR = ["senioren", "langjährige erfahrung", "experte", "expertin"]
EXPERIENCE_TEXT_JUNIOR = ["berufseinstieg", "traineeprogramm", "erste erfahrungen"]
EXPERIENCE_LEVELS = ["Lead", "Senior", "Junior", "Regular"]

# Role families from title substrings, first match wins.
ROLE_RULES = [
    ("Analytics Engineer", ["analytics engineer"]),
    ("Data Engineer", ["data engineer", "dateningenieur", "cloud engineer"]),
    ("Data Scientist", ["data scientist", "data science", "machine learning", "ml"]),
    ("Data Analyst / BI Specialist", ["analyst", "analytics", "bi", "business intelligence"]),
]
ROLE_OTHER = "Other Data Professional"

# Title tiers of the seniority report, first match wins.
TIER_RULES = [
    ("Senior / Lead", ["senior", "lead", "principal", "head", "erfahren"]),
    ("Junior", ["junior", "trainee", "einsteiger", "entry"]),
]
TIER_OTHER = "Regular / Mid-Level"

# Work modes read from the title, first match wins.
WORK_MODE_RULES = [
    ("Full Remote", ["remote", "homeoffice", "home office", "telearbeit", "vollremote"]),
    ("Hybrid", ["hybrid", "teilzeit ho", "flexibel", "vor ort/ho"]),
]
WORK_MODE_OTHER = "On-Site / Unspecified"

# Countries the staging data test accepts.
ACCEPTED_COUNTRIES = ["Deutschland", "Österreich", "Schweiz"]

# Lifespan buckets: label, order, lowest and highest days online.
LIFESPAN_BUCKETS = [
    ("0-3 Days", 1, 0, 3),
    ("4-7 Days", 2, 4, 7),
    ("8-14 Days", 3, 8, 14),
    ("15-30 Days", 4, 15, 30),
    ("31-60 Days", 5, 31, 60),
    ("2+ Months", 6, 61, 999),
]

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Legal forms that may end a company name, in lower case.
LEGAL_FORMS = ["gmbh", "mbh", "ag", "se", "kg", "kgaa", "ohg", "ug", "co", "e.v."]
