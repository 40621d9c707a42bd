from tickertide.cli import main

main()
